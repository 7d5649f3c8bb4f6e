SELECT s.plan_id, driver, stop_no, visit_id, window_start, window_end, duration, load
FROM {{flatten_route_stops}} s
LEFT JOIN {{flatten_visits}} v
ON v.plan_id = s.plan_id AND visit_id = location_id AND stop_no > 0 AND location_id <> 'depot'
