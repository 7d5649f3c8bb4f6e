WITH gauges AS (
  SELECT list({id: station_id, x: longitude, y: latitude} ORDER BY station_id) AS listed
  FROM rain_stations WHERE isfinite(longitude) AND isfinite(latitude)
), measured AS (
  SELECT date_hour, listed, list_transform(listed, lambda g:
    (longitude - g.x) * (longitude - g.x) + (latitude - g.y) * (latitude - g.y)) AS distances
  FROM (SELECT *, (SELECT listed FROM gauges) AS listed FROM {{taxi_points}})
  WHERE in_city AND date_hour IS NOT NULL AND listed IS NOT NULL
), supply AS (
  SELECT listed[list_position(distances, list_min(distances))].id AS station_id, date_hour,
    count(*) AS points
  FROM measured GROUP BY ALL
), weather AS (
  SELECT station_id, date_hour, bool_or(value <> 0) AS raining FROM {{rain_readings}} GROUP BY ALL
)
FROM supply LEFT JOIN weather USING (station_id, date_hour)
