SELECT batch_id, record_no, plane_type, date_hour FROM {{flight_records}}
