SELECT *, CASE WHEN status = 'L' AND has_actual_arrival
  THEN date_diff('second', published_ts, arrival_ts) / 60 END AS delay_minutes
FROM {{current_flights}}
