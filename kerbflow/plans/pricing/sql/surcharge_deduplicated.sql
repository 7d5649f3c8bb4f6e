WITH supply AS (
  SELECT date_hour, sum(nb_taxi)::BIGINT AS nb_taxi
  FROM (
    SELECT DISTINCT fleet_id, snapshot_time, coordinates, date_hour, nb_taxi
    FROM {{taxi_documents}} WHERE nb_taxi > 0
  )
  GROUP BY date_hour
), demand AS (
  SELECT date_hour, sum(seats)::BIGINT AS nb_passenger
  FROM {{current_flights}} LEFT JOIN plane_types ON plane_type = iata_code
  GROUP BY date_hour
), rain AS (
  SELECT date_hour, count(*) FILTER (value <> 0) AS rain_effect
  FROM (
    SELECT * FROM {{regional_readings}}
    QUALIFY row_number() OVER (
      PARTITION BY station_id, reading_time
      ORDER BY landed_at DESC, snapshot_id DESC, reading_no DESC) = 1
  )
  GROUP BY date_hour
)
SELECT date_hour, nb_taxi, nb_passenger, rain_effect,
  (nb_passenger // nb_taxi) * (1 + rain_effect // 4) AS surcharge
FROM supply JOIN demand USING (date_hour) JOIN rain USING (date_hour)
