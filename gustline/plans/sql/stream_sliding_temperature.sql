-- uses: readings
WITH counted AS (
    SELECT DISTINCT region, dt, temp FROM readings
    WHERE region IS NOT NULL AND dt IS NOT NULL AND temp BETWEEN -90 AND 60
)
SELECT region, to_timestamp((floor(dt / 900) - back) * 900) AS window_start,
    count(*) AS n_readings, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM counted)
GROUP BY ALL
