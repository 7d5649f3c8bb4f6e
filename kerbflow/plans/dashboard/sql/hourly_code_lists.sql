SELECT date_hour, list(code ORDER BY code) AS codes, count(*) AS flight_count,
  if(count(*) > 4, array_to_string(codes[:3], ',') || ', ....', array_to_string(codes, ','))
    AS flight_preview
FROM {{flight_records}}
WHERE date_hour IS NOT NULL AND code IS NOT NULL
GROUP BY date_hour
