SELECT * FROM {{flight_records}}
WHERE code || departure_airport || published_arrival IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY carrier_code, flight_number, departure_airport, published_arrival
  ORDER BY fetched_at DESC, batch_id DESC, record_no DESC) = 1
