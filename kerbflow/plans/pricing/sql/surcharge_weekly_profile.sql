SELECT isodow(hour_start)::INT AS weekday, hour(hour_start)::INT AS hour_of_day, count(*) AS hours,
  quantile_cont(surcharge, 0.5) AS median_surcharge, quantile_cont(surcharge, 0.9) AS p90_surcharge
FROM {{dated_prices}}
WHERE surcharge IS NOT NULL
GROUP BY ALL
