WITH punctual_taxis AS (FROM taxi_snapshots WHERE landed_at <= slot_ts + INTERVAL 12 HOUR),
punctual_flights AS (FROM flight_batches WHERE landed_at <= slot_ts + INTERVAL 12 HOUR),
punctual_rain AS (FROM rain_snapshots WHERE landed_at <= slot_ts + INTERVAL 12 HOUR),
earlier AS (
  WITH taxi_snapshots AS (FROM punctual_taxis),
  flight_batches AS (FROM punctual_flights),
  rain_snapshots AS (FROM punctual_rain)
  FROM {{hourly_surcharge}}
)
SELECT later.*,
  CASE WHEN earlier.date_hour IS NULL THEN 'inserted'
    WHEN earlier.nb_taxi = later.nb_taxi AND earlier.rain_effect = later.rain_effect
      AND earlier.nb_passenger IS NOT DISTINCT FROM later.nb_passenger THEN 'unchanged'
    ELSE 'updated' END AS change,
  earlier.surcharge AS previous_surcharge
FROM {{hourly_surcharge}} later LEFT JOIN earlier ON earlier.date_hour = later.date_hour
