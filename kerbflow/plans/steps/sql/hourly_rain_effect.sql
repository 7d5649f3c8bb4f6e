SELECT date_hour, rain_effect FROM {{hourly_wet_stations}}
