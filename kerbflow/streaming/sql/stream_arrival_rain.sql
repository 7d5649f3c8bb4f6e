SELECT carrier_code, flight_number, arrival_ts, count(DISTINCT station_id) AS wet_stations,
  max(ts) AS last_wet
FROM {{flight_records}}
JOIN {{regional_readings}} ON ts BETWEEN arrival_ts - INTERVAL 30 MINUTE AND arrival_ts
WHERE status = 'L' AND code IS NOT NULL AND has_actual_arrival AND value <> 0
GROUP BY ALL
