WITH wet AS (
  SELECT station_id, ts, max(value) AS mm,
    ts - lag(ts) OVER (PARTITION BY station_id ORDER BY ts) > INTERVAL 15 MINUTE AS after_pause
  FROM {{rain_readings}}
  WHERE station_id IS NOT NULL AND ts IS NOT NULL AND value > 0 AND isfinite(value)
  GROUP BY station_id, ts
)
SELECT station_id, min(ts) AS first_wet, max(ts) AS last_wet, count(*) AS wet_times,
  max(mm) AS peak_mm
FROM (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station_id ORDER BY ts) AS episode
  FROM wet
)
GROUP BY station_id, episode
