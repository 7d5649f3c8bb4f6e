WITH RECURSIVE dense AS (
  SELECT *, row_number() OVER (ORDER BY cell_x, cell_y) AS cell FROM {{fine_cells}}
  QUALIFY points * count(*) OVER () >= 3 * sum(points) OVER ()
), links AS (
  SELECT a.cell, b.cell AS neighbour FROM dense a JOIN dense b
  ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1 AND abs(a.cell_y - b.cell_y) <= 1
), reached(cell, origin) AS (
  SELECT cell, cell FROM links GROUP BY cell HAVING min(neighbour) = cell
  UNION
  SELECT neighbour, origin FROM reached JOIN links USING (cell)
)
SELECT dense.cell_x, dense.cell_y, dense.points,
  head.cell_x AS hotspot_x, head.cell_y AS hotspot_y,
  count(*) OVER hotspot AS hotspot_cells, (sum(dense.points) OVER hotspot)::BIGINT AS hotspot_points
FROM dense
JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) labels USING (cell)
JOIN dense head ON head.cell = origin
WINDOW hotspot AS (PARTITION BY origin)
