SELECT date_hour, sum(seats)::BIGINT AS nb_passenger, count(*) AS records,
  count(*) - count(seats) AS records_without_seats
FROM {{flight_records}} LEFT JOIN plane_types ON plane_type = iata_code
WHERE date_hour IS NOT NULL
GROUP BY date_hour
