WITH centred AS (
  SELECT *, median(nb_taxi) OVER (PARTITION BY hour(hour_start)) AS usual
  FROM {{hourly_taxi_count}} supply JOIN {{calendar_hours}} calendar USING (date_hour)
), scaled AS (
  SELECT *, median(abs(nb_taxi - usual)) OVER (PARTITION BY hour(hour_start)) AS spread FROM centred
)
SELECT date_hour, nb_taxi, usual, spread, (nb_taxi - usual) / nullif(spread, 0) AS score,
  coalesce(abs(score) > 5, false) AS anomaly
FROM scaled
