SELECT snapshot_time AS "timestamp", taxi_count AS "count" FROM {{taxi_documents}} WHERE has_feature
