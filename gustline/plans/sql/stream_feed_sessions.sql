-- uses: arrivals
WITH numbered AS (
    SELECT *, count(*) FILTER (next_at > deadline)
        OVER (PARTITION BY feed_id ORDER BY arrived_at DESC) AS later_delays
    FROM arrivals
)
SELECT feed_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS n_arrivals,
    min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM archive_log JOIN numbered USING (feed_id, arrived_at)
GROUP BY feed_id, later_delays
