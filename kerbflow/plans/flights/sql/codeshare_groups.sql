SELECT departure_airport, published_arrival, plane_type,
  list_sort(list(DISTINCT code)) AS flight_codes, (count(DISTINCT code) - 1) * seats AS excess_seats
FROM {{flight_records}} LEFT JOIN plane_types ON plane_type = iata_code
WHERE code || departure_airport || published_arrival || plane_type IS NOT NULL
GROUP BY departure_airport, published_arrival, plane_type, seats
HAVING count(DISTINCT code) > 1
