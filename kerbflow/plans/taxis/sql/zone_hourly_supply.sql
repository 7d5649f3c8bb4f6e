SELECT zone_id, date_hour, zone_name, count(*) AS nb_taxi
FROM {{taxi_points}} JOIN taxi_zones
ON min_lon < longitude AND longitude < max_lon AND min_lat < latitude AND latitude < max_lat
WHERE date_hour IS NOT NULL AND NOT isnan(max_lon) AND NOT isnan(max_lat)
GROUP BY ALL
