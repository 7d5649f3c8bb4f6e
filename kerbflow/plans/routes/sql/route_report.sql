SELECT plan_id, driver, stop_no, line_no, stops.location_id, address, arrival, finish,
  window_start AS earliest, window_end AS latest, duration, load
FROM {{flatten_route_stops}} stops
JOIN {{stop_visits}} details USING (plan_id, driver, stop_no)
JOIN {{stops_in_report_order}} numbers USING (plan_id, driver, stop_no)
