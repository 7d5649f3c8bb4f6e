SELECT plan_id, driver, stop_no::INT AS stop_no, s.location_id AS location_id,
  s.location_name AS address, s.arrival_time AS arrival, s.finish_time AS finish
FROM (
  SELECT plan_id, driver, unnest(stops) AS s, generate_subscripts(stops, 1) - 1 AS stop_no
  FROM {{plan_routes}}
)
