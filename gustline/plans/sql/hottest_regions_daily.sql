-- uses: points
SELECT obs_date, row_number() OVER (PARTITION BY obs_date ORDER BY max_temp DESC, region) AS place,
    region, max_temp, reached_at
FROM (
    SELECT observed_at::DATE AS obs_date, region, max(temp) AS max_temp,
        first(observed_at ORDER BY temp DESC, dt) AS reached_at
    FROM points GROUP BY ALL
)
QUALIFY place <= 10
