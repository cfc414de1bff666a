-- uses: points
WITH marked AS (
    SELECT *, (temp = lag(temp) OVER series AND dt - lag(dt) OVER series <= 1800) IS NOT TRUE AS starts
    FROM points WINDOW series AS (PARTITION BY region ORDER BY dt)
)
SELECT region, min(observed_at) AS started_at, max(observed_at) AS ended_at, temp,
    count(*) AS n_points
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY region ORDER BY dt) AS run FROM marked)
GROUP BY region, run, temp HAVING max(dt) - min(dt) >= 7200
