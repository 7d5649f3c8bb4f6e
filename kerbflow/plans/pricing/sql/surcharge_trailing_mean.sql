WITH prices AS {{dated_prices}}
SELECT this.date_hour, this.surcharge,
  count(frame.surcharge) AS priced_hours, avg(frame.surcharge) AS mean_24h,
  this.surcharge - max(frame.surcharge)
    FILTER (frame.hour_start = this.hour_start - INTERVAL 1 HOUR) AS hour_change
FROM prices this
JOIN prices frame ON frame.hour_start BETWEEN this.hour_start - INTERVAL 23 HOUR AND this.hour_start
GROUP BY this.date_hour, this.surcharge
