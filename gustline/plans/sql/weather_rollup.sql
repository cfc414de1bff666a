-- uses: points
SELECT CASE grouping(region, day_start, hour_start)
        WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'region' ELSE 'all' END AS grain,
    region, coalesce(hour_start, day_start) AS period_start, count(*) AS n_points,
    min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity
FROM (
    SELECT *, date_trunc('day', observed_at) AS day_start,
        date_trunc('hour', observed_at) AS hour_start
    FROM points
)
GROUP BY ROLLUP (region, day_start, hour_start) HAVING n_points > 0
