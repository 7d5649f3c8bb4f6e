WITH files AS (SELECT *, string_split(file_text, chr(10)) AS parts FROM rolled_files),
lines AS (
  FROM (
    SELECT agent_id, roll_no, feed, len(parts) AS part_count,
      unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM files
  )
  WHERE line_no < part_count OR line <> ''
), counted AS (
  SELECT *, sum((line = '{')::INT) OVER so_far AS opened,
    sum((line = '}')::INT) OVER so_far - (line = '}')::INT AS closed_before
  FROM lines
  WINDOW so_far AS (PARTITION BY agent_id ORDER BY roll_no, line_no)
)
SELECT agent_id, min(roll_no) AS first_roll,
  first(line_no ORDER BY roll_no, line_no)::INT AS first_line,
  first(feed ORDER BY roll_no) AS feed, max(roll_no) AS last_roll, count(*) AS line_count,
  sha256(string_agg(line, '' ORDER BY roll_no, line_no)) AS document_sha256
FROM counted
JOIN (
  SELECT agent_id, roll_no,
    roll_no - row_number() OVER (PARTITION BY agent_id ORDER BY roll_no) AS lost_before
  FROM rolled_files
) USING (agent_id, roll_no)
GROUP BY agent_id, opened, closed_before
HAVING bool_or(line = '{') AND bool_or(line = '}') AND min(lost_before) = max(lost_before)
