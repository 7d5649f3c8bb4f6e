SELECT * EXCLUDE (date_hour, seats, type_name) FROM {{explode_flights}}
