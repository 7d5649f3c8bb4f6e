-- Every expected slot with what its responses amount to.
SELECT run_id, calendar.feed, slot_ts, count(response_id) AS attempts,
  count(*) FILTER (http_status = 200) > 0 AS done,
  last(http_status ORDER BY received_at, response_id) AS last_status
FROM {{snapshot_calendar}} calendar LEFT JOIN feed_responses USING (run_id, slot_ts)
GROUP BY ALL
