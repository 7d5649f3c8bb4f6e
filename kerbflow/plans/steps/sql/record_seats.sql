SELECT batch_id, record_no, plane_type, seats,
  CASE WHEN iata_code IS NOT NULL THEN coalesce(type_name, 'NA') END AS type_name
FROM {{flight_records}} LEFT JOIN plane_types ON plane_type = iata_code
