WITH steps AS (
  SELECT *, row_number() OVER flight AS report_no FROM {{flight_records}}
  WHERE code || departure_airport || published_arrival || status IS NOT NULL
  WINDOW flight AS (
    PARTITION BY carrier_code, flight_number, departure_airport, published_arrival
    ORDER BY fetched_at, batch_id, record_no)
  QUALIFY status IS DISTINCT FROM lag(status) OVER flight
)
SELECT carrier_code, flight_number, departure_airport, published_arrival,
  list(status ORDER BY report_no) AS status_path, arg_max(status, report_no) AS current_status,
  max(fetched_at) AS status_since
FROM steps
GROUP BY ALL
