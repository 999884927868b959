-- Questions that the knowledge base could not answer, grouped by their letters and digits.
WITH calls AS (SELECT * FROM model_replies QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at) = 1),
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
  QUALIFY row_number() OVER (PARTITION BY chat_id, message_id ORDER BY attempt DESC, created_at DESC, request_id DESC) = 1),
asked AS (SELECT *, trim(regexp_replace(lower(question), '[^\p{L}\p{N}]+', ' ', 'g')) AS q, status = 'no_evidence' AS missed FROM latest_reply)
SELECT q AS question, count(*) AS n_messages, count(*) FILTER (missed) AS n_unanswered,
       count(DISTINCT chat_id) FILTER (missed) AS n_chats, max(created_at) FILTER (missed) AS last_asked_at
FROM asked
GROUP BY q
HAVING count(*) FILTER (missed) > 0
