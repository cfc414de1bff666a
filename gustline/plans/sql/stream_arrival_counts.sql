SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS n_arrivals,
    count(DISTINCT feed_id) AS n_feeds
FROM archive_log GROUP BY window_start
