SELECT plan_id, unnest(map_keys(solution)) AS driver, unnest(map_values(solution)) AS stops
FROM route_plans
