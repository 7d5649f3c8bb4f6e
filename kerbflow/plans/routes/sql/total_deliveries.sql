WITH routes AS {{plan_routes}},
requests AS {{flatten_visits}},
serving AS (FROM {{flatten_route_stops}} WHERE stop_no > 0 AND location_id <> 'depot'),
served AS (
  SELECT r.plan_id, count(location_id) AS times
  FROM requests r LEFT JOIN serving s ON s.plan_id = r.plan_id AND location_id = visit_id
  GROUP BY r.plan_id, visit_id
), strays AS (
  FROM serving s ANTI JOIN requests r ON s.plan_id = r.plan_id AND location_id = visit_id
)
SELECT plan_id,
  (SELECT count(stops) FROM routes WHERE plan_id = p.plan_id) AS routes,
  (SELECT coalesce(sum(len(stops) - 2), 0)::BIGINT FROM routes WHERE plan_id = p.plan_id)
    AS total_deliveries,
  (SELECT count(*) FROM served WHERE plan_id = p.plan_id) AS requested,
  (SELECT count(*) FROM served WHERE plan_id = p.plan_id AND times = 0) AS unserved,
  (SELECT count(*) FROM served WHERE plan_id = p.plan_id AND times > 1) AS served_twice,
  (SELECT count(*) FROM strays WHERE plan_id = p.plan_id) AS unknown_stops
FROM route_plans p
