-- Audit events of every distinct call.
WITH calls AS (SELECT * FROM model_replies QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at) = 1)
SELECT request_id, 1 AS seq, 'info' AS level, 'question' AS event, question AS detail FROM calls
UNION ALL SELECT request_id, 2, 'error', 'error', error FROM calls WHERE error IS NOT NULL
UNION ALL SELECT request_id, 2, 'info', 'answer', answer FROM calls WHERE error IS NULL
UNION ALL SELECT request_id, 3, 'info', 'sources',
       array_to_string(list_transform(list_filter(string_split(coalesce(context, ''), chr(10) || chr(10)), lambda p: p <> ''),
                       lambda p, i: 'Doc ' || i || ': ' || substring(p, 1, 50) || '...'), ' | ')
FROM calls WHERE error IS NULL
