WITH chosen AS (
  SELECT date_hour,
    [p[:2] FOR p IN coalesce(coordinates, []) IF abs(p[1]) <= 180 AND abs(p[2]) <= 90] AS pairs
  FROM {{taxi_documents}}
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY date_hour, fleet_id ORDER BY ts DESC, snapshot_id DESC) = 1
)
SELECT date_hour, count(*) AS fleets, sum(len(pairs))::BIGINT AS points,
  list_sort(flatten(list(pairs))) AS coordinates
FROM chosen
GROUP BY date_hour
