WITH slots AS (
  SELECT *, min(slot_ts) FILTER (NOT done) OVER (PARTITION BY run_id) AS stop_ts
  FROM {{slot_outcomes}}
)
SELECT run_id, count(slot_ts) AS expected_slots,
  count(slot_ts) FILTER (stop_ts IS NULL OR slot_ts < stop_ts) AS done_slots,
  stop_ts AS resume_ts,
  CASE WHEN stop_ts IS NULL THEN 'complete'
    WHEN max(attempts) FILTER (slot_ts = stop_ts) > 0 THEN 'failed' ELSE 'pending' END AS state,
  max(last_status) FILTER (slot_ts = stop_ts) AS last_status
FROM collection_runs LEFT JOIN slots USING (run_id)
GROUP BY run_id, stop_ts
