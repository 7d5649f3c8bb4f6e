WITH texts AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION SELECT 'item', item_id, text FROM benchmark)
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY kind, id) AS size
    FROM (SELECT DISTINCT kind, id, array_to_string(words[place:place + 4], ' ') AS shingle
          FROM (SELECT *, unnest(generate_series(1, len(words) - 4)) AS place
                FROM texts WHERE len(words) >= 5))
), matches AS (
    SELECT d.id AS doc_id, count(*) / i.size AS share
    FROM shingles d JOIN shingles i USING (shingle)
    WHERE d.kind = 'document' AND i.kind = 'item'
    GROUP BY d.id, i.id, i.size
    HAVING 100 * count(*) >= 80 * i.size
    UNION ALL
    SELECT d.id, 1
    FROM texts d, texts i
    WHERE d.kind = 'document' AND i.kind = 'item' AND len(i.words) BETWEEN 1 AND 4
      AND contains(' ' || array_to_string(d.words, ' ') || ' ',
                   ' ' || array_to_string(i.words, ' ') || ' ')
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
