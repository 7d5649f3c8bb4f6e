SELECT response_id,
  if(feed = 'flights', strftime(slot_ts, '%Y/%-m/%-d/%-H'), strftime(slot_ts, '%Y-%m-%dT%H:%M:%S'))
    AS request_time,
  strftime(slot_ts, '%Y%m%d_%H%M') || if(feed = 'rain', '', strftime(slot_ts, '%S')) AS file_stem
FROM feed_responses
