-- uses: parsed_messages, readings
WITH incomplete AS (
    SELECT feed_id, msg_offset, count(*) AS n FROM readings
    WHERE region IS NULL OR dt IS NULL OR temp IS NULL OR lat IS NULL OR lon IS NULL
    GROUP BY ALL
)
SELECT feed_id, msg_offset, coalesce(len(elements), 0) AS n_readings,
    coalesce(n, 0) AS n_incomplete,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN elements IS NULL THEN 'unreadable'
        WHEN n_readings <> 26 THEN 'wrong_count'
        WHEN n_incomplete > 0 THEN 'incomplete'
        ELSE 'ok' END AS verdict,
    CASE WHEN msg_value IS NOT NULL
        THEN nullif(min(msg_offset) OVER (PARTITION BY feed_id, msg_value), msg_offset)
    END AS repeat_of
FROM parsed_messages LEFT JOIN incomplete USING (feed_id, msg_offset)
