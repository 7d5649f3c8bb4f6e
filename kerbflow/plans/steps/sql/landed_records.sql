SELECT batch_id, record_no, carrier_code, flight_number, departure_airport, published_arrival
FROM {{flight_records}}
WHERE status = 'L'
