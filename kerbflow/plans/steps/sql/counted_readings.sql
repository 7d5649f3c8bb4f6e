SELECT snapshot_id, reading_no, date_hour, station_id, value FROM {{regional_readings}}
