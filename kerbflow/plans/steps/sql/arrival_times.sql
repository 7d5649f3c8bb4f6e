SELECT batch_id, record_no, gate_arrival, runway_arrival, published_arrival, arrival_time
FROM {{flight_records}}
