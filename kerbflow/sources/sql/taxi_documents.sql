-- Each taxi snapshot with the fields of its first feature.
SELECT snapshot_id, fleet_id, slot_ts, landed_at,
  features[1] IS NOT NULL AS has_feature,
  features[1].properties.timestamp AS snapshot_time,
  features[1].properties.taxi_count AS taxi_count,
  features[1].geometry.coordinates AS coordinates,
  string_split(snapshot_time, ':')[1] AS date_hour,
  CASE WHEN regexp_matches(snapshot_time, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN try_strptime(snapshot_time[:19], '%Y-%m-%dT%H:%M:%S') END AS ts,
  coalesce(len(list_filter(features[1].geometry.coordinates, lambda p:
    p[1] > 103.98 AND p[1] < 103.9937 AND p[2] > 1.345411 AND p[2] < 1.36622)), 0) AS nb_taxi
FROM taxi_snapshots
