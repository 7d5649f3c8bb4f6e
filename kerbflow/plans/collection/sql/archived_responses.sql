SELECT *,
  strftime(slot_ts, '%Y%m%d_%H%M') || if(feed = 'rain', '', strftime(slot_ts, '%S')) || '.json'
    AS file_name
FROM feed_responses
WHERE feed IN ('taxi', 'rain', 'flights') AND http_status = 200 AND json_valid(body_text)
QUALIFY row_number() OVER (
  PARTITION BY run_id, feed, file_name ORDER BY received_at DESC, response_id DESC) = 1
