SELECT hour_start::DATE AS day,
  row_number() OVER (
    PARTITION BY hour_start::DATE ORDER BY surcharge DESC, date_hour)::INT AS place,
  date_hour, nb_taxi, nb_passenger, rain_effect, surcharge
FROM {{dated_prices}}
WHERE surcharge IS NOT NULL
QUALIFY place <= 3
