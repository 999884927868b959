-- Hashing embedding (256 token counts) of every question update.
WITH updates AS (SELECT * FROM chat_messages QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1),
questions AS (SELECT * FROM updates WHERE CASE WHEN text IS NULL OR regexp_full_match(text, '[\s\p{Z}]*') THEN 'ignore'
            WHEN regexp_matches(text, '^(?i)/start(\s|@|$)') THEN 'start'
            WHEN regexp_matches(text, '^/[\p{L}\p{N}_]') THEN 'ignore'
            ELSE 'question' END = 'question'),
slots AS (SELECT update_id,
                 list_transform(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'),
                                lambda t: CAST(CAST(('0x' || substr(md5(t), 1, 8)) AS UBIGINT) % 256 AS INTEGER)) AS s
          FROM questions)
SELECT update_id, CAST(list_transform(range(256), lambda i: len(list_filter(s, lambda x: x = i))) AS FLOAT[]) AS embedding
FROM slots
