SELECT date_hour, nb_taxi, nb_passenger, flight_codes, rain_effect, surcharge
FROM {{hourly_surcharge}} prices LEFT JOIN {{hourly_flight_codes}} codes USING (date_hour)
