SELECT date_hour, nullif(array_to_string(codes, '|'), '') AS flight_codes FROM {{hourly_code_lists}}
