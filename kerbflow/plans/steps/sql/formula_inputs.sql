SELECT * EXCLUDE (surcharge) FROM {{hourly_surcharge}}
