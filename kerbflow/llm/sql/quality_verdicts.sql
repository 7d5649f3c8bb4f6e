WITH texts AS {{spaced_words}}, lines AS (
    SELECT doc_id, source, md5(text) AS page, line, len(parts) AS n_words,
           regexp_replace(lower(array_to_string(parts, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS parts
          FROM (SELECT doc_id, source, text, unnest(string_split(text, chr(10))) AS line
                FROM texts))
    WHERE len(parts) > 0
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, normal) AS holders,
           holders > 100 OR holders >= 5
               AND 100 * holders > count(DISTINCT page) OVER (PARTITION BY source) AS removed
    FROM lines
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
           count(*) FILTER (removed) AS lost_lines, sum(n_words) FILTER (removed) AS lost_words
    FROM counted GROUP BY doc_id
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (SELECT doc_id, place
          FROM (SELECT doc_id, words, unnest(generate_series(1, len(words) - 7)) AS place
                FROM texts)
          QUALIFY count(*) OVER (
              PARTITION BY doc_id, array_to_string(words[place:place + 7], ' ')) > 1),
         range(8) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND coalesce(lost_words, 0) <= least(n_words - 20, n_words / 2) AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines,
       coalesce(lost_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
