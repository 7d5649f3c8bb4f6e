SELECT fields[1] AS iata_code,
  CASE WHEN regexp_full_match(fields[2], '[0-9]{1,9}') THEN fields[2]::BIGINT END AS seats,
  coalesce(nullif(fields[3], ''), 'NA') AS type_name
FROM {{csv_data_lines}}
WHERE file_path = 'capacity_lines'
QUALIFY line_no = max(line_no) OVER (PARTITION BY fields[1])
