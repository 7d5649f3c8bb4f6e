WITH lines AS (
  SELECT file_path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line_text
  FROM (SELECT file_path, string_split(file_text, chr(10)) AS parts FROM spool_files)
  WHERE ends_with(file_path, '.csv')
  UNION ALL
  SELECT 'capacity_lines', line_no, line_text FROM capacity_lines
)
SELECT file_path, line_no,
  [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR f IN string_split(line_text, ',')]
    AS fields
FROM lines
