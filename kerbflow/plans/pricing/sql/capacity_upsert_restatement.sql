WITH merged AS (
  SELECT iata_code, coalesce(revision.seats, plane_types.seats) AS seats
  FROM plane_types FULL JOIN {{scan_capacity_csv}} revision USING (iata_code)
), later AS (WITH plane_types AS (FROM merged) FROM {{hourly_surcharge}})
SELECT date_hour, earlier.nb_passenger AS old_passengers, later.nb_passenger AS new_passengers,
  earlier.surcharge AS old_surcharge, later.surcharge AS new_surcharge
FROM {{hourly_surcharge}} earlier JOIN later USING (date_hour)
WHERE earlier.nb_passenger IS DISTINCT FROM later.nb_passenger
