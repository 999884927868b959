-- Latest version of every chat message and its number of distinct updates.
WITH updates AS (SELECT * FROM chat_messages QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1)
SELECT chat_id, message_id, update_id, received_at, text,
       CAST(count(*) OVER (PARTITION BY chat_id, message_id) AS INTEGER) AS n_versions
FROM updates
QUALIFY row_number() OVER (PARTITION BY chat_id, message_id ORDER BY received_at DESC, update_id DESC) = 1
