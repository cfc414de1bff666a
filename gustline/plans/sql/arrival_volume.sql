WITH marked AS (
    SELECT feed_id, time_bucket(INTERVAL 15 MINUTE, arrived_at) AS window_start,
        msg_offset IS NOT NULL AND row_number()
            OVER (PARTITION BY feed_id, msg_offset ORDER BY arrived_at, log_id) > 1 AS again
    FROM archive_log
), windows AS (
    SELECT feed_id,
        unnest(generate_series(min(window_start), max(window_start), INTERVAL 15 MINUTE))
            AS window_start
    FROM marked GROUP BY feed_id
)
SELECT feed_id, window_start, count(again) AS n_arrivals, count(*) FILTER (again) AS n_redelivered
FROM windows LEFT JOIN marked USING (feed_id, window_start)
GROUP BY ALL
