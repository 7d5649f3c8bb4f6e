WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY fleet_id ORDER BY slot_ts, snapshot_id)
    - row_number() OVER (PARTITION BY fleet_id, snapshot_time ORDER BY slot_ts, snapshot_id)
    AS spell
  FROM (SELECT DISTINCT fleet_id, slot_ts, snapshot_id, snapshot_time FROM {{taxi_documents}})
)
SELECT fleet_id, first(snapshot_id ORDER BY slot_ts, snapshot_id) AS first_snapshot_id,
  snapshot_time, min(slot_ts) AS first_slot, max(slot_ts) AS last_slot,
  count(DISTINCT slot_ts) AS slots, count(*) AS snapshots
FROM numbered
WHERE snapshot_time IS NOT NULL
GROUP BY fleet_id, snapshot_time, spell
HAVING slots > 1
