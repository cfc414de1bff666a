SELECT feed_id, msg_offset + 1 AS first_missing, lead(msg_offset) OVER topic - 1 AS last_missing,
    last_missing - msg_offset AS n_missing, min(arrived_at) AS before_at,
    lead(min(arrived_at)) OVER topic AS after_at
FROM archive_log WHERE msg_offset IS NOT NULL
GROUP BY feed_id, msg_offset
WINDOW topic AS (PARTITION BY feed_id ORDER BY msg_offset)
QUALIFY n_missing > 0
