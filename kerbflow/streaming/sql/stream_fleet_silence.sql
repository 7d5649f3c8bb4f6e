WITH slots AS (
  SELECT fleet_id, slot_ts AS last_slot,
    lead(slot_ts) OVER (PARTITION BY fleet_id ORDER BY slot_ts) AS next_slot,
    max(slot_ts) OVER () AS latest
  FROM (SELECT DISTINCT fleet_id, slot_ts FROM taxi_snapshots)
)
SELECT fleet_id, last_slot, next_slot,
  date_diff('microsecond', last_slot, coalesce(next_slot, latest)) // 1000000 AS silent_seconds
FROM slots
WHERE coalesce(next_slot, latest) > last_slot + INTERVAL 600 SECOND
