SELECT feed, regexp_extract(file_path, '\.([^./]*)$', 1) AS suffix, count(*) AS files,
  sum(strlen(file_text))::BIGINT AS total_bytes, count(*) FILTER (file_text = '') AS empty_files,
  count(DISTINCT replace(file_text, chr(10), '')) AS distinct_texts
FROM spool_files
GROUP BY ALL
