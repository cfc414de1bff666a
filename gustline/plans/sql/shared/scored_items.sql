-- uses: items, points
SELECT items.*, points.temp AS observed
FROM items LEFT JOIN points
    ON points.region = items.region AND abs(points.dt - epoch(items.forecast_at)) <= 450
WHERE forecast_at IS NOT NULL AND temperature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY received ORDER BY abs(dt - epoch(forecast_at)), dt) = 1
