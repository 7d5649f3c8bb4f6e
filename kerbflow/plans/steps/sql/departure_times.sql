SELECT batch_id, record_no, estimated_departure, departure_date, published_departure, departure_time
FROM {{flight_records}}
