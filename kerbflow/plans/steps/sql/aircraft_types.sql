SELECT batch_id, record_no, plane_type, actual_type, coalesce(flown_type, '') AS flown_type
FROM {{flight_records}}
