SELECT date_trunc('hour', called_at) AS hour_start, count(*) AS n_calls,
    max(n_recent) AS peak_calls, first(called_at ORDER BY n_recent DESC, called_at) AS peak_at
FROM (
    SELECT called_at,
        count(*) OVER (ORDER BY epoch_us(called_at) RANGE 59999999 PRECEDING) AS n_recent
    FROM (SELECT DISTINCT response_id, called_at FROM api_responses)
)
GROUP BY ALL
