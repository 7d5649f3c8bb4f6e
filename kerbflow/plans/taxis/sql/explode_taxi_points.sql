SELECT snapshot_id, fleet_id, slot_ts::DATE AS slot_date, point_no, date_hour,
  longitude, latitude, in_box
FROM {{taxi_points}}
