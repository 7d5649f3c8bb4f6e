SELECT batch_id,
  [r.carrierFsCode FOR r IN flight_statuses] AS carrier_code,
  [r.flightNumber FOR r IN flight_statuses] AS flight_number,
  [r.flightEquipment.scheduledEquipmentIataCode FOR r IN flight_statuses] AS plane_type,
  [r.operationalTimes.actualGateArrival.dateLocal FOR r IN flight_statuses] AS gate_arrival,
  [r.operationalTimes.actualRunwayArrival.dateLocal FOR r IN flight_statuses] AS runway_arrival,
  [r.operationalTimes.publishedArrival.dateLocal FOR r IN flight_statuses] AS published_arrival
FROM flight_batches
