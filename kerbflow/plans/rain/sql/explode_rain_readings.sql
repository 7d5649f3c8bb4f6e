SELECT snapshot_id, reading_no, reading_time, date_hour, station_id, value,
  (value <> 0)::INT AS rain_flag
FROM {{rain_readings}}
