SELECT plane_type,
  CASE WHEN plane_type IS NULL THEN 'missing' WHEN iata_code IS NULL THEN 'unlisted'
    ELSE 'no_seats' END AS reason,
  count(*) AS records, count(DISTINCT carrier_code) AS carriers,
  count(*) / sum(count(*)) OVER () AS share
FROM {{flight_records}} LEFT JOIN plane_types ON plane_type = iata_code
GROUP BY plane_type, iata_code, seats
QUALIFY seats IS NULL
