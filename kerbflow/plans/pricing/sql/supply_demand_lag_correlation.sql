WITH supply AS (
  FROM {{hourly_taxi_count}} counts JOIN {{calendar_hours}} calendar USING (date_hour)
), shifted AS (
  SELECT nb_taxi, lag_hours, strftime(hour_start - to_hours(lag_hours), '%Y-%m-%dT%H') AS date_hour
  FROM (SELECT nb_taxi, hour_start, unnest(range(-6, 7)) AS lag_hours FROM supply)
), paired AS (
  FROM shifted JOIN {{hourly_passengers}} demand USING (date_hour) WHERE nb_passenger IS NOT NULL
)
SELECT lag_hours::INT AS lag_hours, count(nb_taxi) AS pairs,
  CASE WHEN count(DISTINCT nb_taxi) > 1 AND count(DISTINCT nb_passenger) > 1
    THEN corr(nb_taxi, nb_passenger) END AS correlation
FROM range(-6, 7) lags(lag_hours) LEFT JOIN paired USING (lag_hours)
GROUP BY lag_hours
