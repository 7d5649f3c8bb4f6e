SELECT date_hour, flight_preview FROM {{hourly_code_lists}}
