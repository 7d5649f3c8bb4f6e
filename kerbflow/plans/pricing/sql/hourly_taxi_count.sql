SELECT date_hour, sum(d.nb_taxi)::BIGINT AS nb_taxi, count(*) AS snapshots,
  count(DISTINCT fleet_id) AS fleets, sum(d.nb_taxi) / count(*) AS taxis_per_snapshot
FROM {{taxi_documents}} d
WHERE date_hour IS NOT NULL
GROUP BY date_hour
HAVING sum(d.nb_taxi) > 0
