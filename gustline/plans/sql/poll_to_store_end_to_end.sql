-- uses: published
WITH origins AS (
    SELECT region_name, max(data_dt)::BIGINT AS dt FROM published
    WHERE data_dt IS NOT NULL AND data_temp IS NOT NULL
    GROUP BY cycle_id, region_name
), predicted AS (
    SELECT region_name, count(DISTINCT dt) AS n
    FROM (SELECT region_name, dt + unnest([900, 1800, 2700, 3600]) AS dt FROM origins)
    GROUP BY region_name
)
SELECT region_name AS region, count(DISTINCT cycle_id) AS n_messages, count(*) AS n_observations,
    to_timestamp(min(data_dt)) AS first_at, to_timestamp(max(data_dt)) AS last_at,
    avg(data_temp) AS mean_temp, coalesce(max(n), 0) AS n_predictions
FROM published LEFT JOIN predicted USING (region_name)
GROUP BY region_name
