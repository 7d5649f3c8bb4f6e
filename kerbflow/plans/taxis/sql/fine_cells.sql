SELECT floor(longitude * 1000)::INT AS cell_x, floor(latitude * 1000)::INT AS cell_y,
  count(*) AS points
FROM {{taxi_points}}
WHERE is_fix
GROUP BY ALL
