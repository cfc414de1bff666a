SELECT * EXCLUDE (times), times[(len(times) * 50 + 99) // 100] AS median_ms,
    times[(len(times) * 95 + 99) // 100] AS p95_ms
FROM (
    SELECT feed_id, date_trunc('hour', called_at) AS hour_start, count(*) AS n_calls,
        count(*) FILTER (status = 200) AS n_ok, count(*) FILTER (status = 429) AS n_throttled,
        count(*) FILTER (status IS NULL) AS n_timeouts,
        count(*) FILTER (status NOT IN (200, 429)) AS n_errors,
        list(elapsed_ms ORDER BY elapsed_ms) FILTER (elapsed_ms IS NOT NULL) AS times
    FROM (SELECT DISTINCT * FROM api_responses) LEFT JOIN stations USING (station_id)
    GROUP BY ALL
)
