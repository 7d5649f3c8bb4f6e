WITH landed AS (
  SELECT date_hour, count(*) AS records, sum(seats)::BIGINT AS landed_passengers
  FROM {{flight_records}} LEFT JOIN plane_types ON flown_type = iata_code
  WHERE status = 'L'
  GROUP BY date_hour
)
SELECT date_hour, nb_passenger, surcharge, coalesce(records, 0) AS landed_records,
  landed_passengers, (landed_passengers // nb_taxi) * (1 + rain_effect // 4) AS landed_surcharge
FROM {{hourly_surcharge}} prices LEFT JOIN landed USING (date_hour)
