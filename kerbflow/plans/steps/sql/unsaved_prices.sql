FROM {{hourly_surcharge}}
