SELECT date_hour, nb_passenger, rain_effect
FROM {{hourly_passengers}} demand JOIN {{hourly_wet_stations}} rain USING (date_hour)
