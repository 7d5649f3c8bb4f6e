SELECT date_hour, flight_count FROM {{hourly_code_lists}}
