WITH aircraft AS (
  FROM {{flight_records}}
  WHERE date_hour IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY departure_airport, coalesce(published_arrival, arrival_time), plane_type,
      if(departure_airport || published_arrival IS NULL, [carrier_code, flight_number], NULL)
    ORDER BY fetched_at DESC, batch_id DESC, record_no DESC) = 1
), demand AS (
  SELECT date_hour, count(*) AS records, sum(seats)::BIGINT AS passengers
  FROM aircraft LEFT JOIN plane_types ON plane_type = iata_code
  GROUP BY date_hour
)
SELECT date_hour, nb_passenger, surcharge, coalesce(records, 0) AS aircraft_records,
  passengers AS aircraft_passengers,
  (passengers // nb_taxi) * (1 + rain_effect // 4) AS aircraft_surcharge
FROM {{hourly_surcharge}} prices LEFT JOIN demand USING (date_hour)
