SELECT fleet_id, snapshot_time, len(coordinates) AS points, nb_taxi
FROM (SELECT DISTINCT fleet_id, snapshot_time, coordinates, nb_taxi FROM {{taxi_documents}})
WHERE snapshot_time IS NOT NULL AND coordinates IS NOT NULL
