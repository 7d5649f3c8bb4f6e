SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS snapshots,
  sum(nb_taxi)::BIGINT AS nb_taxi
FROM (
  SELECT nb_taxi,
    time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start
  FROM {{taxi_documents}} WHERE ts IS NOT NULL
)
GROUP BY window_start
