-- Every question update with the reply its user received, or NULLs.
WITH updates AS (SELECT * FROM chat_messages QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1),
questions AS (SELECT * FROM updates WHERE CASE WHEN text IS NULL OR regexp_full_match(text, '[\s\p{Z}]*') THEN 'ignore'
            WHEN regexp_matches(text, '^(?i)/start(\s|@|$)') THEN 'start'
            WHEN regexp_matches(text, '^/[\p{L}\p{N}_]') THEN 'ignore'
            ELSE 'question' END = 'question'),
calls AS (SELECT * FROM model_replies QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at) = 1),
screened AS (SELECT *, CASE WHEN error IS NOT NULL OR answer IS NULL THEN 'error'
            WHEN starts_with(regexp_replace(answer, '^\s+|\s+$', '', 'g'), '{') OR starts_with(regexp_replace(answer, '^\s+|\s+$', '', 'g'), '[') OR contains(answer, '```')
                 OR regexp_matches(answer, '(?m)^\|') OR regexp_matches(answer, 'Case [0-9]+:') THEN 'raw_record'
            WHEN regexp_replace(answer, '^\s+|\s+$', '', 'g') = ''
                 OR len(list_filter(regexp_extract_all(answer, '[0-9]+(?:\.[0-9]+)?'),
                                    lambda x: NOT list_contains(regexp_extract_all(coalesce(context, ''), '[0-9]+(?:\.[0-9]+)?'), x))) > 0
                 OR NOT contains(coalesce(context, ''), answer) THEN 'no_evidence'
            ELSE 'answered' END AS status FROM calls),
latest_reply AS (
  SELECT *, count(*) OVER (PARTITION BY chat_id, message_id) AS n_calls FROM screened
  QUALIFY row_number() OVER (PARTITION BY chat_id, message_id ORDER BY attempt DESC, created_at DESC, request_id DESC) = 1)
SELECT q.update_id, q.chat_id, q.message_id, q.text, l.request_id, l.status,
       CASE WHEN l.request_id IS NOT NULL THEN CASE l.status WHEN 'answered' THEN l.answer
                   WHEN 'raw_record' THEN 'I cannot display raw patient data.'
                   WHEN 'no_evidence' THEN 'I don''t have enough information about that in the provided context.'
                   WHEN 'error' THEN 'Sorry, error processing request.' END END AS reply
FROM questions AS q LEFT JOIN latest_reply AS l ON l.chat_id = q.chat_id AND l.message_id = q.message_id
