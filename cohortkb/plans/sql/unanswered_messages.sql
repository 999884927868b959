-- Question updates whose message never got a non-NULL answer.
WITH updates AS (SELECT * FROM chat_messages QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1),
questions AS (SELECT * FROM updates WHERE CASE WHEN text IS NULL OR regexp_full_match(text, '[\s\p{Z}]*') THEN 'ignore'
            WHEN regexp_matches(text, '^(?i)/start(\s|@|$)') THEN 'start'
            WHEN regexp_matches(text, '^/[\p{L}\p{N}_]') THEN 'ignore'
            ELSE 'question' END = 'question')
SELECT update_id, chat_id, message_id FROM questions AS q
WHERE NOT EXISTS (SELECT 1 FROM model_replies AS r
                  WHERE r.chat_id = q.chat_id AND r.message_id = q.message_id AND r.answer IS NOT NULL)
