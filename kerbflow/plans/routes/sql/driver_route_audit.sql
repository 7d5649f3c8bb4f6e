WITH clock AS (
  SELECT DISTINCT minutes::INT AS minutes, unnest([
    printf('%d:%02d', minutes // 60, minutes % 60),
    printf('%02d:%02d', minutes // 60, minutes % 60)]) AS shown
  FROM range(6000) every(minutes)
), delivered AS (
  SELECT plan_id, driver, count(*) AS deliveries, sum(load)::BIGINT AS total_load,
    count(*) FILTER (arrived.minutes < opens.minutes) AS early_stops,
    count(*) FILTER (arrived.minutes > closes.minutes) AS late_stops
  FROM {{flatten_route_stops}} stops
  JOIN {{stop_visits}} details USING (plan_id, driver, stop_no)
  LEFT JOIN clock arrived ON arrived.shown = arrival
  LEFT JOIN clock opens ON opens.shown = window_start
  LEFT JOIN clock closes ON closes.shown = window_end
  WHERE visit_id IS NOT NULL
  GROUP BY ALL
)
SELECT plan_id, driver,
  coalesce(deliveries, 0) AS deliveries, coalesce(total_load, 0) AS total_load,
  coalesce(early_stops, 0) AS early_stops, coalesce(late_stops, 0) AS late_stops,
  coalesce(total_load, 0) > capacity AS over_capacity,
  if(back.minutes < due.minutes, 0, back.minutes - due.minutes) AS overtime_minutes
FROM {{plan_routes}} routes
LEFT JOIN delivered USING (plan_id, driver)
LEFT JOIN {{flatten_fleet}} vehicles USING (plan_id, driver)
LEFT JOIN clock back ON back.shown = stops[-1].arrival_time
LEFT JOIN clock due ON due.shown = shift_end
