WITH documents AS (
  SELECT *, count(*) OVER (PARTITION BY snapshot_id) AS copies,
    coalesce(len(coordinates), 0) AS size,
    coalesce(len(list_filter(coordinates, lambda p:
      abs(p[1]) <= 180 AND abs(p[2]) <= 90 AND NOT (p[1] = 0 AND p[2] = 0))), 0) AS good_points
  FROM {{taxi_documents}}
  QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1
)
SELECT fleet_id, sum(copies)::BIGINT AS delivered, count(*) AS snapshots,
  sum(size)::BIGINT AS points, count(*) FILTER (size = 0) AS empty_snapshots,
  count(*) - count(ts) AS bad_times, count(*) FILTER (taxi_count <> size) AS count_mismatches,
  sum(size - good_points)::BIGINT AS bad_points
FROM documents
GROUP BY fleet_id
