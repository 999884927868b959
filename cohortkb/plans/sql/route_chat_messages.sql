-- Distinct updates routed to question, start or ignore.
WITH updates AS (SELECT * FROM chat_messages QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1)
SELECT update_id, chat_id, message_id,
       CASE WHEN text IS NULL OR regexp_full_match(text, '[\s\p{Z}]*') THEN 'ignore'
            WHEN regexp_matches(text, '^(?i)/start(\s|@|$)') THEN 'start'
            WHEN regexp_matches(text, '^/[\p{L}\p{N}_]') THEN 'ignore'
            ELSE 'question' END AS route,
       text
FROM updates
