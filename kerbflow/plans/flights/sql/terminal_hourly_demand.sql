WITH landed AS (
  SELECT date_hour, arrival_terminal AS gate, coalesce(seats, 0) AS seats
  FROM {{current_flights}} LEFT JOIN plane_types ON flown_type = iata_code
  WHERE status = 'L'
)
SELECT date_hour, count(*) AS flights,
  sum(if(gate = '1', seats, 0))::BIGINT AS terminal_1,
  sum(if(gate = '2', seats, 0))::BIGINT AS terminal_2,
  sum(if(gate = '3', seats, 0))::BIGINT AS terminal_3,
  sum(if(gate = '4', seats, 0))::BIGINT AS terminal_4,
  sum(if(gate IN ('', '1', '2', '3', '4'), 0, seats))::BIGINT AS terminal_other,
  sum(if(gate = '', seats, 0))::BIGINT AS terminal_unknown
FROM landed
GROUP BY date_hour
