-- Case statistics of every gene that a question names.
WITH updates AS (SELECT * FROM chat_messages QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1),
questions AS (SELECT * FROM updates WHERE CASE WHEN text IS NULL OR regexp_full_match(text, '[\s\p{Z}]*') THEN 'ignore'
            WHEN regexp_matches(text, '^(?i)/start(\s|@|$)') THEN 'start'
            WHEN regexp_matches(text, '^/[\p{L}\p{N}_]') THEN 'ignore'
            ELSE 'question' END = 'question'),
known AS (SELECT gene, count(*) AS n_cases,
       'Gene: ' || gene || chr(10) || 'Number of cases: ' || count(*) || chr(10)
       || 'Minimum age of onset: ' || coalesce(CAST(min(ageofonset) AS VARCHAR), 'unknown') || chr(10)
       || 'Maximum age of onset: ' || coalesce(CAST(max(ageofonset) AS VARCHAR), 'unknown') || chr(10)
       || 'Mean age of onset: ' || coalesce(printf('%.2f', avg(ageofonset)), 'unknown') || chr(10)
       || 'Median age of onset: ' || coalesce(printf('%.1f', CAST(median(ageofonset) AS DOUBLE)), 'unknown') || chr(10)
       || 'Mean survival in months: ' || coalesce(printf('%.2f', avg(survivalmonths)), 'unknown') AS text
FROM cases_typed WHERE gene IS NOT NULL GROUP BY gene),
named AS (SELECT DISTINCT update_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS token FROM questions)
SELECT update_id, gene, n_cases, known.text
FROM named JOIN known ON token = lower(gene)
