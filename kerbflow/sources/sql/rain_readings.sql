-- Each reading of each rain snapshot's first item.
SELECT snapshot_id, slot_ts, landed_at, reading_no::INT AS reading_no, reading_time,
  reading.station_id AS station_id,
  reading.value AS value,
  string_split(reading_time, ':')[1] AS date_hour,
  CASE WHEN regexp_matches(reading_time, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN try_strptime(reading_time[:19], '%Y-%m-%dT%H:%M:%S') END AS ts
FROM (
  SELECT snapshot_id, slot_ts, landed_at, rain_items[1].timestamp AS reading_time,
    unnest(rain_items[1].readings) AS reading,
    generate_subscripts(rain_items[1].readings, 1) - 1 AS reading_no
  FROM rain_snapshots
)
WHERE reading IS NOT NULL
