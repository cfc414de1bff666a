-- uses: points
WITH lines AS (
    SELECT region, last_dt, count(*) AS n_points, avg(dt - last_dt) AS x, avg(temp) AS y,
        CASE WHEN n_points > 1 THEN regr_slope(temp, dt - last_dt) ELSE 0 END AS slope
    FROM (SELECT *, max(dt) OVER (PARTITION BY region) AS last_dt FROM points)
    GROUP BY region, last_dt
)
SELECT region, step, to_timestamp(last_dt + 900 * step) AS forecast_at,
    y + slope * (900 * step - x) AS temperature, n_points
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM lines)
