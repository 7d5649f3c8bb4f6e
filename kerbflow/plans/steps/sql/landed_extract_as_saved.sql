SELECT nullif(carrier_code, '') AS carrier_code, nullif(flight_number, '') AS flight_number,
  nullif(departure_airport, '') AS departure_airport, departure_time, arrival_time, duration,
  nullif(arrival_terminal, '') AS arrival_terminal, nullif(airplane, '') AS airplane
FROM {{landed_flights}}
