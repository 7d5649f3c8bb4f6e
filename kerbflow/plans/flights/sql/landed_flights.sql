SELECT carrier_code, flight_number, departure_airport,
  departure_time[:17] || '00' AS departure_time, arrival_time[:17] || '00' AS arrival_time,
  duration, arrival_terminal, coalesce(flown_type, '') AS airplane
FROM {{flight_records}}
WHERE status = 'L'
