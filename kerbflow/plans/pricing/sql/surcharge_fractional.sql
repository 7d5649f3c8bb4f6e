SELECT date_hour, surcharge, wet_stations,
  (nb_passenger / nb_taxi) * (1 + wet_stations / 4) AS fractional_surcharge
FROM {{hourly_surcharge}} prices JOIN {{hourly_wet_stations}} rain USING (date_hour)
