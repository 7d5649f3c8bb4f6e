SELECT run_id, feed, file_name, response_id, slot_ts::DATE AS slot_date,
  sha256(body_text) AS body_sha256
FROM {{archived_responses}}
