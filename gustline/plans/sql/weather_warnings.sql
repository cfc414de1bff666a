-- uses: keyed_history
WITH sightings AS (
    SELECT region, dt, 'frost' AS hazard, temp AS value FROM keyed_history
    WHERE is_plausible AND temp <= 0
    UNION SELECT region, dt, 'heat', temp FROM keyed_history WHERE is_plausible AND temp >= 35
    UNION SELECT region, dt, 'gale', wind_gust FROM keyed_history
    WHERE isfinite(wind_gust) AND wind_gust BETWEEN 17.2 AND 120
    UNION SELECT region, dt, 'fog', visibility FROM keyed_history
    WHERE visibility BETWEEN 0 AND 1000
    UNION SELECT region, dt, 'strong_uv', uvi FROM keyed_history
    WHERE isfinite(uvi) AND uvi BETWEEN 8 AND 25
), marked AS (
    SELECT *, (dt - lag(dt) OVER (PARTITION BY region, hazard ORDER BY dt) > 3600) IS TRUE AS starts
    FROM sightings
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY region, hazard ORDER BY dt) AS episode FROM marked
)
SELECT region, hazard, to_timestamp(min(dt)) AS started_at, to_timestamp(max(dt)) AS ended_at,
    if(hazard IN ('frost', 'fog'), min(value), max(value)) AS worst
FROM numbered GROUP BY region, hazard, episode HAVING max(dt) - min(dt) >= 1800
