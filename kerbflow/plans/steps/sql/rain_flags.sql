SELECT value, rain_flag, count(*) AS readings FROM {{explode_rain_readings}} GROUP BY ALL
