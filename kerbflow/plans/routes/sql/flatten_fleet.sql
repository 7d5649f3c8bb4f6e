SELECT plan_id, driver, v.start_location.id AS location_id, v.start_location.name AS address,
  v.shift_start AS shift_start, v.shift_end AS shift_end, v.capacity AS capacity
FROM (
  SELECT plan_id, unnest(map_keys(fleet)) AS driver, unnest(map_values(fleet)) AS v FROM route_plans
)
