WITH arrivals AS (
    SELECT feed_id, arrived_at AS last_seen, arrived_at + INTERVAL 1200 SECOND AS deadline,
        lead(arrived_at) OVER feed AS resumed_at, max(msg_offset) OVER feed AS reached,
        max(arrived_at) OVER () AS as_of
    FROM archive_log WINDOW feed AS (PARTITION BY feed_id ORDER BY arrived_at, log_id)
    QUALIFY coalesce(resumed_at, as_of) > deadline
), steps AS (
    SELECT late.*, next.sent_at AS next_sent_at,
        greatest(next.msg_offset - 1 - reached, 0) AS n_skipped
    FROM arrivals AS late LEFT JOIN archive_log AS next
        ON next.feed_id = late.feed_id AND next.arrived_at > last_seen
            AND coalesce(next.msg_offset > reached, next.msg_offset IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY late.feed_id, last_seen ORDER BY next.arrived_at, next.log_id) = 1
)
SELECT feed_id, last_seen, deadline, resumed_at, n_skipped,
    CASE WHEN next_sent_at IS NULL THEN 'unknown'
        WHEN next_sent_at <= deadline THEN 'archiver'
        WHEN n_skipped > 0 THEN 'lost_messages'
        ELSE 'producer' END AS cause
FROM steps
