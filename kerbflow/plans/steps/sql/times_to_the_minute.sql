SELECT batch_id, record_no, departure_time[:17] || '00' AS departure_minute,
  arrival_time[:17] || '00' AS arrival_minute
FROM {{flight_records}}
