FROM {{csv_fields}}
QUALIFY fields[1] NOT IN ('', first(fields[1]) OVER (PARTITION BY file_path ORDER BY line_no))
