-- uses: arrivals
WITH RECURSIVE alerts AS (
    SELECT feed_id, deadline FROM arrivals WHERE coalesce(next_at, as_of) > deadline
), sent (feed_id, notified_at) AS (
    SELECT feed_id, min(deadline) FROM alerts GROUP BY feed_id
    UNION ALL
    SELECT feed_id, min(deadline) FROM sent JOIN alerts USING (feed_id)
    WHERE deadline >= notified_at + INTERVAL 6 HOUR GROUP BY feed_id
)
SELECT feed_id, notified_at, count(*) - 1 AS n_suppressed
FROM sent JOIN alerts USING (feed_id)
WHERE deadline >= notified_at AND deadline < notified_at + INTERVAL 6 HOUR
GROUP BY ALL
