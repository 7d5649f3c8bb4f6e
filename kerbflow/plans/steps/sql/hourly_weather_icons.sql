SELECT date_hour, rain_effect AS rainy, greatest(4 - rain_effect, 0) AS sunny
FROM {{hourly_wet_stations}}
