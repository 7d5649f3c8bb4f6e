SELECT date_hour, nb_taxi // 4 AS available_taxis, nb_passenger,
  coalesce(flight_count, 0) AS flight_count, coalesce(flight_preview, '') AS flight_preview,
  rain_effect AS rainy, greatest(4 - rain_effect, 0) AS sunny, surcharge
FROM {{hourly_surcharge}} prices LEFT JOIN {{hourly_code_lists}} codes USING (date_hour)
