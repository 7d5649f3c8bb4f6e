WITH marked AS (
  SELECT *, ts - lag(ts) OVER spot > INTERVAL 120 SECOND AS after_gap
  FROM (
    SELECT DISTINCT fleet_id, longitude, latitude, in_box, ts FROM {{taxi_points}}
    WHERE is_fix AND ts IS NOT NULL
  )
  WINDOW spot AS (PARTITION BY fleet_id, longitude, latitude ORDER BY ts)
)
SELECT fleet_id, longitude, latitude, min(ts) AS first_seen, max(ts) AS last_seen,
  count(*) AS sightings, in_box
FROM (
  SELECT *, count(*) FILTER (after_gap)
    OVER (PARTITION BY fleet_id, longitude, latitude ORDER BY ts) AS stay
  FROM marked
)
GROUP BY fleet_id, longitude, latitude, in_box, stay
HAVING last_seen - first_seen >= INTERVAL 300 SECOND
