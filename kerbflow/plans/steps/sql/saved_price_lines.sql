-- A quoted hour key can hold a line feed, and its row then takes two lines.
SELECT unnest(string_split(concat(
  if(regexp_matches(date_hour, '[,"\r\n]'), '"' || replace(date_hour, '"', '""') || '"', date_hour),
  ',', nb_taxi, ',', nb_passenger, ',', rain_effect, ',', surcharge), chr(10))) AS line
FROM {{hourly_surcharge}}
