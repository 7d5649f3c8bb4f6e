SELECT date_hour, nb_taxi, nb_taxi // 4 AS available_taxis FROM {{hourly_taxi_count}}
