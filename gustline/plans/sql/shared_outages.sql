-- uses: arrivals
WITH instants AS (
    SELECT DISTINCT unnest([arrived_at, deadline]) AS instant FROM arrivals
), states AS (
    SELECT instant, lead(instant) OVER (ORDER BY instant) AS until,
        count(*) FILTER (deadline <= instant) AS n_late,
        n_late >= 2 AND 2 * n_late > count(feed_id) AS is_outage
    FROM instants LEFT JOIN arrivals ON arrived_at <= instant AND instant < next_at
    GROUP BY instant
)
SELECT min(instant) AS started_at, max(until) AS ended_at, max(n_late) AS peak_late_feeds
FROM (SELECT *, sum((NOT is_outage)::INT) OVER (ORDER BY instant) AS outage FROM states)
WHERE is_outage GROUP BY outage
