-- Each flight record, with its fields and what is derived from them.
SELECT batch_id, slot_ts, fetched_at, landed_at, record_no::INT AS record_no,
  r.carrierFsCode AS carrier_code,
  r.flightNumber AS flight_number,
  r.departureAirportFsCode AS departure_airport,
  r.status AS status,
  r.operationalTimes.estimatedGateDeparture.dateLocal AS estimated_departure,
  r.departureDate.dateLocal AS departure_date,
  r.operationalTimes.publishedDeparture.dateLocal AS published_departure,
  r.operationalTimes.actualGateArrival.dateLocal AS gate_arrival,
  r.operationalTimes.actualRunwayArrival.dateLocal AS runway_arrival,
  r.operationalTimes.publishedArrival.dateLocal AS published_arrival,
  r.flightDurations.scheduledBlockMinutes AS block_minutes,
  r.flightDurations.scheduledAirMinutes AS air_minutes,
  coalesce(r.airportResources.arrivalTerminal, '') AS arrival_terminal,
  r.flightEquipment.scheduledEquipmentIataCode AS plane_type,
  r.flightEquipment.actualEquipmentIataCode AS actual_type,
  carrier_code || flight_number AS code,
  coalesce(nullif(actual_type, ''), nullif(plane_type, '')) AS flown_type,
  coalesce(nullif(block_minutes, 0), nullif(air_minutes, 0)) AS duration,
  coalesce(estimated_departure, departure_date, published_departure) AS departure_time,
  coalesce(gate_arrival, runway_arrival, published_arrival) AS arrival_time,
  coalesce(gate_arrival, runway_arrival) IS NOT NULL AS has_actual_arrival,
  string_split(arrival_time, ':')[1] AS date_hour,
  CASE WHEN regexp_matches(arrival_time, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN try_strptime(arrival_time[:19], '%Y-%m-%dT%H:%M:%S') END AS arrival_ts,
  CASE WHEN regexp_matches(published_arrival, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN try_strptime(published_arrival[:19], '%Y-%m-%dT%H:%M:%S') END AS published_ts
FROM (
  SELECT batch_id, slot_ts, fetched_at, landed_at,
    unnest(flight_statuses) AS r, generate_subscripts(flight_statuses, 1) - 1 AS record_no
  FROM flight_batches
)
WHERE r IS NOT NULL
