-- uses: points, readings
WITH counted AS (
    SELECT * FROM (
        SELECT region, dt, temp, 0 AS received FROM points
        UNION ALL
        SELECT region, dt, temp, received FROM readings
        WHERE region IS NOT NULL AND dt IS NOT NULL AND temp BETWEEN -90 AND 60
    )
    QUALIFY received = min(received) OVER (PARTITION BY region, dt)
)
SELECT region, to_timestamp(dt)::DATE AS obs_date, count(*) AS n_points,
    count(*) FILTER (received > 0) AS n_new, min(temp) AS min_temp, max(temp) AS max_temp,
    avg(temp) AS mean_temp
FROM counted GROUP BY ALL
