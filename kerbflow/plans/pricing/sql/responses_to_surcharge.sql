WITH texts AS (SELECT feed, try_cast(body_text AS JSON) AS document FROM {{archived_responses}})
FROM {{prices_from_texts}}
