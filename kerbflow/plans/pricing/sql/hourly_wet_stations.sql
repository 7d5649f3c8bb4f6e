SELECT date_hour, count(*) AS readings, count(*) FILTER (value <> 0) AS rain_effect,
  count(DISTINCT station_id) FILTER (value <> 0) AS wet_stations
FROM {{regional_readings}}
GROUP BY date_hour
