WITH texts AS (
  SELECT feed, try_cast(file_text AS JSON) AS document
  FROM spool_files WHERE ends_with(file_path, '.json')
), plane_types AS (FROM {{scan_capacity_csv}})
FROM {{prices_from_texts}}
