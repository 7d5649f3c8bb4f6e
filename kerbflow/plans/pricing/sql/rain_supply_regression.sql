WITH shares AS (
  SELECT date_hour, avg(in_box::INT) AS y FROM {{taxi_points}} WHERE on_globe GROUP BY date_hour
), wetness AS (SELECT date_hour, rain_effect / readings AS x FROM {{hourly_wet_stations}})
SELECT hour(hour_start)::INT AS hour_of_day, count(*) AS hours,
  CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM shares JOIN wetness USING (date_hour) JOIN {{calendar_hours}} calendar USING (date_hour)
GROUP BY hour_of_day
