FROM {{hourly_surcharge}} ORDER BY date_hour LIMIT 20
