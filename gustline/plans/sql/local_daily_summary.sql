-- uses: points
WITH dated AS (
    SELECT points.*, timezone(coalesce(zones.name, 'UTC'), observed_at)::DATE AS local_date,
        count(main) OVER (PARTITION BY region, local_date, main) AS n_alike
    FROM points LEFT JOIN pg_timezone_names() AS zones ON zones.name = points.timezone
)
SELECT region, local_date, count(*) AS n_points, min(temp) AS min_temp, max(temp) AS max_temp,
    avg(temp) AS mean_temp, first(observed_at ORDER BY temp DESC, dt) AS warmest_at,
    max(wind_gust) FILTER (isfinite(wind_gust)) AS max_gust,
    first(main ORDER BY n_alike DESC, main) AS usual_main
FROM dated GROUP BY ALL
