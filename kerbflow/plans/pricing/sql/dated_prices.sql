SELECT * FROM {{hourly_surcharge}} prices JOIN {{calendar_hours}} calendar USING (date_hour)
