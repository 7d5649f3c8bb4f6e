SELECT carrier_code, count(*) AS flights, count(*) FILTER (status = 'C') AS cancelled,
  count(delay_minutes) AS timed_flights, count(*) FILTER (delay_minutes > 15) AS late_flights,
  count(delay_minutes)
    FILTER (date_trunc('hour', arrival_ts) <> date_trunc('hour', published_ts)) AS moved_hour,
  avg(delay_minutes) AS mean_delay, median(delay_minutes) AS median_delay
FROM {{flight_delays}}
GROUP BY carrier_code
