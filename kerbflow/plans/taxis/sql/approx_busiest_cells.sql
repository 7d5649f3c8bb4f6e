SELECT cell_x, cell_y, points AS estimated_points, (sum(points) OVER ())::BIGINT AS total_points
FROM {{fine_cells}}
QUALIFY points * 1000 >= total_points
