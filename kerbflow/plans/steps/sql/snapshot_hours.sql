SELECT snapshot_id, slot_ts, snapshot_time, date_hour FROM {{taxi_documents}}
