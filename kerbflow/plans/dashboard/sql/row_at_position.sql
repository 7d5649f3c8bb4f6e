SELECT row_number() OVER (ORDER BY date_hour) AS "position", * FROM {{served_rows}}
QUALIFY "position" = 20
