SELECT date_hour, floor(longitude * 100)::INT AS cell_x, floor(latitude * 100)::INT AS cell_y,
  count(*) AS points, count(DISTINCT fleet_id) AS fleets,
  count(*) / sum(count(*)) OVER (PARTITION BY date_hour) AS hour_share
FROM {{taxi_points}}
WHERE on_globe AND date_hour IS NOT NULL
GROUP BY date_hour, cell_x, cell_y
