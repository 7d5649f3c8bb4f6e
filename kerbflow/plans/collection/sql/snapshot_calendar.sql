SELECT run_id, slot_ts, feed,
  if(feed = 'flights', strftime(slot_ts, '%Y/%-m/%-d/%-H'), strftime(slot_ts, '%Y-%m-%dT%H:%M:%S'))
    AS request_time,
  strftime(slot_ts, '%Y%m%d_%H%M') || if(feed = 'rain', '', strftime(slot_ts, '%S')) AS file_stem
FROM (
  SELECT run_id, feed, unnest(generate_series(start_ts, end_ts, to_minutes(step))) AS slot_ts
  FROM collection_runs
  JOIN (VALUES ('taxi', 1), ('rain', 5), ('flights', 360)) steps(feed, step) USING (feed)
)
