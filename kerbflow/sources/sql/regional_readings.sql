SELECT * FROM {{rain_readings}}
WHERE station_id IN ('S33', 'S79', 'S29', 'S84') AND value IS NOT NULL AND date_hour IS NOT NULL
