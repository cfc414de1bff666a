-- The distinct arrivals, each with its deadline, the feed's next arrival and the log's end.
SELECT *, arrived_at + INTERVAL 1200 SECOND AS deadline,
    lead(arrived_at) OVER (PARTITION BY feed_id ORDER BY arrived_at) AS next_at,
    max(arrived_at) OVER () AS as_of
FROM (SELECT DISTINCT feed_id, arrived_at FROM archive_log)
