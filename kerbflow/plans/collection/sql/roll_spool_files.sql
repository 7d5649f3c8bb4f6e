SELECT file_path, feed, strlen(file_text) AS text_bytes,
  (coalesce(sum(least(strlen(file_text), 524288)) OVER earlier, 0) // 524288 + 1)::BIGINT AS roll_no
FROM spool_files
WINDOW earlier AS (
  PARTITION BY feed ORDER BY landed_at, file_path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
