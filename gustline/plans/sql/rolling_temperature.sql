-- uses: points
SELECT region, observed_at, temp, count(*) OVER last_day AS n_points,
    avg(temp) OVER last_day AS mean_temp, min(temp) OVER last_day AS min_temp,
    max(temp) OVER last_day AS max_temp
FROM points
WINDOW last_day AS (PARTITION BY region ORDER BY dt RANGE 86399 PRECEDING)
