WITH landings AS (FROM {{current_flights}} WHERE status = 'L' AND arrival_ts IS NOT NULL),
serving AS (
  SELECT arrival_ts, nb_taxi
  FROM (SELECT DISTINCT arrival_ts FROM landings)
  JOIN {{taxi_documents}} ON ts BETWEEN arrival_ts - INTERVAL 10 MINUTE AND arrival_ts
  QUALIFY row_number() OVER (
    PARTITION BY arrival_ts, fleet_id ORDER BY ts DESC, snapshot_id DESC) = 1
)
SELECT carrier_code, flight_number, departure_airport, published_arrival, arrival_ts,
  count(nb_taxi) AS fleets, coalesce(sum(nb_taxi), 0)::BIGINT AS waiting_taxis
FROM landings LEFT JOIN serving USING (arrival_ts)
GROUP BY ALL
