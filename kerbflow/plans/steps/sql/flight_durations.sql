SELECT batch_id, record_no, block_minutes, air_minutes, duration FROM {{flight_records}}
