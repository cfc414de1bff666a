SELECT 'weather' AS topic,
    row_number() OVER (ORDER BY due_at, feed_id, msg_offset) - 1 AS topic_offset,
    feed_id, msg_offset, due_at, octet_length(msg_value) AS n_bytes, sha256(msg_value) AS digest
FROM (
    SELECT *, max(sent_at) OVER (PARTITION BY feed_id ORDER BY msg_offset) AS due_at
    FROM topic_messages
)
