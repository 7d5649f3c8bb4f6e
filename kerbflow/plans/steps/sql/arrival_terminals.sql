SELECT batch_id, record_no, arrival_terminal FROM {{flight_records}}
