SELECT row_number() OVER (ORDER BY date_hour)::INT AS frame, * FROM {{hourly_surcharge}}
QUALIFY frame <= 20
