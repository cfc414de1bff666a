WITH messages AS (
    SELECT feed_id, msg_offset, count(log_id) AS copies
    FROM topic_messages LEFT JOIN archive_log USING (feed_id, msg_offset) GROUP BY ALL
), ends AS (
    SELECT feed_id, max(msg_offset) AS archive_end FROM archive_log GROUP BY feed_id
)
SELECT feed_id, count(copies) AS n_messages, count(*) FILTER (copies = 0) AS n_missing,
    count(*) FILTER (copies = 1) AS n_once, count(*) FILTER (copies > 1) AS n_repeated,
    max(msg_offset) AS topic_end, archive_end,
    count(copies) FILTER (archive_end IS NULL OR msg_offset > archive_end) AS n_behind
FROM messages FULL JOIN ends USING (feed_id)
GROUP BY feed_id, archive_end
