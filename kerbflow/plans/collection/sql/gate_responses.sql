SELECT response_id, run_id, feed, http_status,
  CASE WHEN feed NOT IN ('taxi', 'rain', 'flights') THEN 'unknown_feed'
    WHEN http_status IS NULL THEN 'timeout'
    WHEN http_status <> 200 THEN 'bad_status'
    WHEN regexp_full_match(coalesce(body_text, ''), '[ \t\r\n]*') THEN 'empty'
    WHEN NOT json_valid(body_text) THEN 'malformed' END AS reason
FROM feed_responses
