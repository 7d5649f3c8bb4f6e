SELECT plan_id, visit_id, visit.location.name AS address, visit.start AS window_start,
  visit."end" AS window_end, visit.duration AS duration, visit.load AS load
FROM (
  SELECT plan_id, unnest(map_keys(visits)) AS visit_id, unnest(map_values(visits)) AS visit
  FROM route_plans
)
