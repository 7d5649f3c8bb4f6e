-- Each entry of each snapshot's coordinates.
SELECT snapshot_id, fleet_id, slot_ts, date_hour, ts, point_no::INT AS point_no,
  pair[1] AS longitude,
  pair[2] AS latitude,
  coalesce(longitude > 103.98 AND longitude < 103.9937
    AND latitude > 1.345411 AND latitude < 1.36622, false) AS in_box,
  longitude > 103.6 AND longitude < 104.1 AND latitude > 1.2 AND latitude < 1.5 AS in_city,
  abs(longitude) <= 180 AND abs(latitude) <= 90 AS on_globe,
  on_globe AND NOT (longitude = 0 AND latitude = 0) AS is_fix
FROM (
  SELECT * EXCLUDE (coordinates),
    unnest(coordinates) AS pair, generate_subscripts(coordinates, 1) - 1 AS point_no
  FROM {{taxi_documents}}
)
