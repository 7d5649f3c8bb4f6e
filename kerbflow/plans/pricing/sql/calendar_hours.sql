-- The taxi feed's hour keys that are real hours. Every priced hour is a key of the taxi feed.
SELECT DISTINCT date_hour, try_strptime(date_hour, '%Y-%m-%dT%H') AS hour_start
FROM {{taxi_documents}}
WHERE regexp_full_match(date_hour, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])') AND hour_start IS NOT NULL
