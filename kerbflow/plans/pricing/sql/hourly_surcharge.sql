SELECT date_hour, nb_taxi, nb_passenger, rain_effect,
  (nb_passenger // nb_taxi) * (1 + rain_effect // 4) AS surcharge
FROM {{hourly_taxi_count}} supply
JOIN {{hourly_passengers}} demand USING (date_hour)
JOIN {{hourly_wet_stations}} rain USING (date_hour)
