-- Distinct calls per model and screened status.
WITH calls AS (SELECT * FROM model_replies QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at) = 1),
screened AS (SELECT *, CASE WHEN error IS NOT NULL OR answer IS NULL THEN 'error'
            WHEN starts_with(regexp_replace(answer, '^\s+|\s+$', '', 'g'), '{') OR starts_with(regexp_replace(answer, '^\s+|\s+$', '', 'g'), '[') OR contains(answer, '```')
                 OR regexp_matches(answer, '(?m)^\|') OR regexp_matches(answer, 'Case [0-9]+:') THEN 'raw_record'
            WHEN regexp_replace(answer, '^\s+|\s+$', '', 'g') = ''
                 OR len(list_filter(regexp_extract_all(answer, '[0-9]+(?:\.[0-9]+)?'),
                                    lambda x: NOT list_contains(regexp_extract_all(coalesce(context, ''), '[0-9]+(?:\.[0-9]+)?'), x))) > 0
                 OR NOT contains(coalesce(context, ''), answer) THEN 'no_evidence'
            ELSE 'answered' END AS status FROM calls)
SELECT model_id, status, count(*) AS n FROM screened GROUP BY model_id, status
