-- uses: keyed_history
SELECT region, obs_date, chunk, count(*) AS n_readings, min(dt) AS first_dt, max(dt) AS last_dt,
    count(*) FILTER (isfinite(temp)) AS n_temps, max(temp) FILTER (isfinite(temp)) AS max_temp
FROM (
    SELECT *, observed_at::DATE AS obs_date,
        (row_number() OVER (PARTITION BY region, obs_date ORDER BY dt, doc_id) - 1) // 26 AS chunk
    FROM keyed_history
)
GROUP BY ALL
