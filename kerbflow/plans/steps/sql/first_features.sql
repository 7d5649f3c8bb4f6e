SELECT snapshot_id, snapshot_time, coordinates FROM {{taxi_documents}}
