SELECT carrier_code, flight_number, departure_airport, published_arrival, status, arrival_time,
  plane_type, batch_id, fetched_at
FROM {{current_flights}}
