SELECT batch_id, record_no,
  coalesce(carrier_code, '') AS carrier_code, coalesce(flight_number, '') AS flight_number,
  coalesce(plane_type, '') AS plane_type, coalesce(gate_arrival, '') AS gate_arrival,
  coalesce(runway_arrival, '') AS runway_arrival,
  coalesce(published_arrival, '') AS published_arrival, coalesce(date_hour, '') AS date_hour,
  seats, CASE WHEN iata_code IS NOT NULL THEN coalesce(type_name, 'NA') END AS type_name
FROM {{flight_records}} LEFT JOIN plane_types ON plane_type = iata_code
