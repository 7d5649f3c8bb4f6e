SELECT run_id, min(slot_ts) AS gap_start, feed, max(slot_ts) AS gap_end,
  count(*) AS missing_slots, sum(attempts)::BIGINT AS failed_attempts
FROM (
  SELECT *, sum(done::INT) OVER (PARTITION BY run_id ORDER BY slot_ts) AS done_before
  FROM {{slot_outcomes}}
)
WHERE NOT done
GROUP BY run_id, feed, done_before
