SELECT level, period, count(*) AS hours, count(surcharge) AS priced_hours,
  count(*) FILTER (rain_effect >= 4) AS rainy_hours,
  sum(nb_taxi)::BIGINT AS nb_taxi, sum(nb_passenger)::BIGINT AS nb_passenger,
  avg(surcharge) AS mean_surcharge, max(surcharge) AS max_surcharge
FROM (
  SELECT *, unnest(['day', 'month', 'total']) AS level,
    unnest([date_hour[:10], date_hour[:7], 'all']) AS period
  FROM {{dated_prices}}
)
GROUP BY level, period
