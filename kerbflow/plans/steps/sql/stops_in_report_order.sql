SELECT plan_id, driver, stop_no,
  row_number() OVER (PARTITION BY plan_id ORDER BY driver DESC, stop_no)::INT AS line_no,
  location_id
FROM {{flatten_route_stops}}
ORDER BY plan_id, line_no
