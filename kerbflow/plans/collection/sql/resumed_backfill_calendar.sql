SELECT calendar.*
FROM {{snapshot_calendar}} calendar JOIN {{backfill_stop_and_resume}} progress USING (run_id)
WHERE slot_ts >= resume_ts
