-- uses: keyed_history
WITH winds AS (
    SELECT region, wind_speed,
        CASE WHEN wind_speed < 0.5 THEN 'calm'
            ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(wind_deg / 45)::INT + 1]
            END AS sector
    FROM keyed_history
    WHERE wind_deg BETWEEN 0 AND 360 AND isfinite(wind_speed) AND wind_speed BETWEEN 0 AND 120
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY region, dt)
)
SELECT region, sector, count(*) AS n_readings,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS share,
    avg(wind_speed) AS mean_speed, max(wind_speed) AS max_speed
FROM winds GROUP BY region, sector
