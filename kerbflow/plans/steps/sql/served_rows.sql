SELECT date_hour,
  concat(date_hour, ',', nb_taxi, ',', nb_passenger, ',', rain_effect, ',', surcharge) AS row_text
FROM {{hourly_surcharge}}
