-- uses: points
WITH RECURSIVE hours AS MATERIALIZED (
    SELECT region, date_trunc('hour', observed_at) AS hour_start, avg(temp) AS y,
        row_number() OVER (PARTITION BY region ORDER BY hour_start) AS n
    FROM points GROUP BY region, hour_start
), states (region, n, hour_start, level, trend) AS (
    SELECT region, n, hour_start, y, 0::DOUBLE FROM hours WHERE n = 1
    UNION ALL
    SELECT hours.region, hours.n, hours.hour_start, 0.5 * y + 0.5 * (level + trend) AS new_level,
        0.3 * (new_level - level) + 0.7 * trend
    FROM states JOIN hours ON hours.region = states.region AND hours.n = states.n + 1
)
SELECT region, step, hour_start + to_hours(step) AS forecast_at,
    level + step * trend AS temperature, n AS n_hours
FROM (SELECT *, unnest(range(1, 7)) AS step FROM states)
QUALIFY n = max(n) OVER (PARTITION BY region)
