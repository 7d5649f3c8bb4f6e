SELECT date_hour, strftime(hour_start, '%Y-%m-%d') AS day, hour(hour_start)::INT AS hour_of_day,
  nb_taxi, nb_passenger, flight_codes, rain_effect, surcharge
FROM {{publish_result_csv}} published LEFT JOIN {{calendar_hours}} calendar USING (date_hour)
