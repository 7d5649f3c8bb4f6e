WITH inputs AS (
  SELECT 'taxi' AS feed, date_hour, landed_at FROM {{taxi_documents}} WHERE nb_taxi > 0
  UNION ALL SELECT 'flights', date_hour, landed_at FROM {{flight_records}}
  UNION ALL SELECT 'rain', date_hour, landed_at FROM {{regional_readings}}
), feeds AS (
  SELECT feed, date_hour, min(landed_at) AS earliest, max(landed_at) AS latest
  FROM inputs WHERE date_hour IS NOT NULL GROUP BY ALL
)
SELECT date_hour, max(earliest) AS first_priced_at,
  last(feed ORDER BY earliest, feed) AS awaited_feed, max(latest) AS settled_at
FROM feeds
GROUP BY date_hour
HAVING count(*) = 3
