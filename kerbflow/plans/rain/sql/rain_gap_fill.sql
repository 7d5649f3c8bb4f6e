WITH readings AS (
  SELECT *, date_diff('second', ts, lead(ts) OVER gauge) AS gap,
    lead(value) OVER gauge AS next_value
  FROM {{corrected_readings}}
  WINDOW gauge AS (PARTITION BY station_id ORDER BY ts)
)
SELECT station_id, ts AS reading_ts, value, false AS filled FROM readings
UNION ALL
SELECT station_id, ts + to_seconds(elapsed), value + (next_value - value) * elapsed / gap, true
FROM (SELECT *, unnest(range(300, gap, 300)) AS elapsed FROM readings WHERE gap <= 1800)
