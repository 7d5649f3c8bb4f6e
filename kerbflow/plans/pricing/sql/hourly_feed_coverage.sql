WITH seen AS (
  SELECT date_hour, 1 AS s, nb_taxi AS t, 0 AS f, 0 AS r FROM {{taxi_documents}}
  UNION ALL SELECT date_hour, 0, 0, 1, 0 FROM {{flight_records}}
  UNION ALL SELECT date_hour, 0, 0, 0, 1 FROM {{regional_readings}}
)
SELECT date_hour, sum(s)::BIGINT AS snapshots, sum(t)::BIGINT AS nb_taxi,
  sum(f)::BIGINT AS records, sum(r)::BIGINT AS readings,
  concat_ws(',', if(sum(t) = 0, 'taxi', NULL), if(sum(f) = 0, 'flights', NULL),
    if(sum(r) = 0, 'rain', NULL)) AS missing
FROM seen
WHERE date_hour IS NOT NULL
GROUP BY date_hour
