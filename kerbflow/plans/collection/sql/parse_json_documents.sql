WITH parsed AS (
  SELECT *, try_cast(file_text AS JSON) AS document,
    CASE feed WHEN 'taxi' THEN document -> 'features' WHEN 'rain' THEN document -> 'items'
      WHEN 'flights' THEN document -> 'flightStatuses' END AS entries
  FROM spool_files WHERE ends_with(file_path, '.json')
)
SELECT file_path, feed,
  CASE WHEN regexp_full_match(file_text, '[ \t\r\n]*') THEN 'empty'
    WHEN NOT json_valid(file_text) THEN 'malformed'
    WHEN json_type(entries) = 'ARRAY' THEN 'ok'
    ELSE 'wrong_shape' END AS verdict,
  if(verdict = 'ok', json_array_length(entries), NULL)::INT AS elements,
  CASE feed WHEN 'taxi' THEN entries ->> '$[0].properties.timestamp'
    WHEN 'rain' THEN entries ->> '$[0].timestamp'
    ELSE entries ->> '$[0].operationalTimes.publishedArrival.dateLocal' END AS first_time
FROM parsed
