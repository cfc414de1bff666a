WITH steps AS (
    SELECT feed_id,
        (epoch_us(lead(started_at) OVER (PARTITION BY feed_id ORDER BY started_at))
            - epoch_us(started_at)) / 1e6 AS step_s,
        floor(step_s / 900 + 0.5) AS n_intervals
    FROM poll_cycles
)
SELECT feed_id, count(*) AS n_firings,
    sum(greatest(n_intervals - 1, 0))::BIGINT AS n_skipped,
    count(*) FILTER (n_intervals = 0) AS n_extra,
    max(step_s) AS longest_step_s,
    96 * avg(step_s - 900) FILTER (n_intervals = 1) AS drift_s_per_day
FROM steps GROUP BY feed_id
