-- uses: arrivals
SELECT feed_id, arrived_at AS last_seen, deadline, next_at AS resumed_at
FROM arrivals WHERE coalesce(next_at, as_of) > deadline
UNION
SELECT feed_id, NULL, NULL, NULL FROM stations ANTI JOIN archive_log USING (feed_id)
