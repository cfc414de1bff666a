-- DuckDB decodes a stray byte as a question mark, which is turned into U+FFFD here.
SELECT feed_id, msg_offset, sent_at, octet_length(msg_value) AS n_bytes,
    coalesce(try(decode(msg_value)), replace(decode(msg_value, 'replace'), '?', chr(65533)))
        AS message
FROM topic_messages
