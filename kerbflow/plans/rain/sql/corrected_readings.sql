SELECT station_id, ts, value FROM {{rain_readings}}
WHERE station_id IS NOT NULL AND ts IS NOT NULL AND value >= 0 AND isfinite(value)
QUALIFY row_number() OVER (
  PARTITION BY station_id, ts ORDER BY landed_at DESC, snapshot_id DESC, reading_no DESC) = 1
