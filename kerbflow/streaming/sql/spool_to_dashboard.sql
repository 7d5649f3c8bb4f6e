WITH records AS (
  SELECT unnest(json_extract(try_cast(file_text AS JSON), '$.flightStatuses[*]')) AS r
  FROM spool_files WHERE feed = 'flights' AND ends_with(file_path, '.json')
), published AS (
  SELECT date_hour, nullif(string_agg(code, '|' ORDER BY code), '') AS flight_codes
  FROM (
    SELECT (r ->> 'carrierFsCode') || (r ->> 'flightNumber') AS code, string_split(coalesce(
      r ->> '$.operationalTimes.actualGateArrival.dateLocal',
      r ->> '$.operationalTimes.actualRunwayArrival.dateLocal',
      r ->> '$.operationalTimes.publishedArrival.dateLocal'), ':')[1] AS date_hour
    FROM records)
  GROUP BY date_hour
)
SELECT row_number() OVER (ORDER BY date_hour) AS position,
  date_hour, nb_taxi, nb_passenger, flight_codes, rain_effect, surcharge,
  nb_taxi // 4 AS available_taxis, len(codes) AS flight_count,
  if(len(codes) > 4, array_to_string(codes[:3], ',') || ', ....',
    coalesce(array_to_string(codes, ','), '')) AS flight_preview,
  rain_effect AS rainy, greatest(4 - rain_effect, 0) AS sunny
FROM (
  SELECT *, coalesce(string_split(flight_codes, '|'), []) AS codes
  FROM {{surcharge_from_files}} prices LEFT JOIN published USING (date_hour))
