-- The surcharge from a table `texts` of feed and well-formed JSON.
WITH taxi_snapshots AS (
  SELECT 0 AS snapshot_id, 0 AS fleet_id, NULL AS slot_ts, NULL AS landed_at,
    json_transform(document -> 'features', '[{
      "geometry": {"coordinates": [["DOUBLE"]]},
      "properties": {"timestamp": "VARCHAR", "taxi_count": "BIGINT"} }]') AS features
  FROM texts WHERE feed = 'taxi'
), rain_snapshots AS (
  SELECT 0 AS snapshot_id, NULL AS slot_ts, NULL AS landed_at,
    json_transform(document -> 'items', '[{
      "timestamp": "VARCHAR",
      "readings": [{"station_id": "VARCHAR", "value": "DOUBLE"}] }]') AS rain_items
  FROM texts WHERE feed = 'rain'
), records AS (
  SELECT unnest(json_extract(document, '$.flightStatuses[*]')) AS r
  FROM texts WHERE feed = 'flights'
), demand AS (
  SELECT string_split(coalesce(
      r ->> '$.operationalTimes.actualGateArrival.dateLocal',
      r ->> '$.operationalTimes.actualRunwayArrival.dateLocal',
      r ->> '$.operationalTimes.publishedArrival.dateLocal'), ':')[1] AS date_hour,
    sum(seats)::BIGINT AS nb_passenger
  FROM records
  LEFT JOIN plane_types ON iata_code = (r ->> '$.flightEquipment.scheduledEquipmentIataCode')
  GROUP BY ALL
)
SELECT date_hour, nb_taxi, nb_passenger, rain_effect,
  (nb_passenger // nb_taxi) * (1 + rain_effect // 4) AS surcharge
FROM {{hourly_taxi_count}} supply
JOIN demand USING (date_hour)
JOIN {{hourly_wet_stations}} rain USING (date_hour)
