SELECT station_id, ts::DATE AS day, count(*) AS readings,
  count(*) FILTER (value > 0) AS wet_readings, sum(value) AS total_mm, max(hour_mm) AS max_hour_mm
FROM (
  SELECT *, sum(value) OVER (PARTITION BY station_id, date_trunc('hour', ts)) AS hour_mm
  FROM {{corrected_readings}}
)
GROUP BY ALL
