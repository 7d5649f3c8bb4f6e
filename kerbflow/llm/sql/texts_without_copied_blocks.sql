-- A line goes if it lies in a stretch of 20 words or more that an earlier document has.
-- Every line has a word, so stretches of up to 20 lines are enough to find them all.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), worded AS (
    SELECT doc_id, number, row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place,
           md5(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')) AS content,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), stretches AS (
    SELECT doc_id, list(number) OVER so_far AS numbers, list(content) OVER so_far AS contents,
           sum(n_words) OVER so_far AS n_words
    FROM (SELECT *, place - unnest(range(least(place, 20))) AS start FROM worded)
    WINDOW so_far AS (PARTITION BY doc_id, start ORDER BY place)
), copied AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS gone
    FROM (FROM stretches WHERE n_words >= 20 QUALIFY doc_id > min(doc_id) OVER (PARTITION BY contents))
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '')
       END AS text,
       count(gone) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN copied USING (doc_id, number)
GROUP BY doc_id
