-- uses: scored_items, points
WITH cases AS (
    SELECT model, temperature, observed, points.temp AS known,
        ceil((epoch(forecast_at) - asked) / 3600)::BIGINT AS lead_hours
    FROM (SELECT *, floor(epoch(requested_at))::BIGINT AS asked FROM scored_items) AS scored
    ASOF JOIN points ON scored.region = points.region AND asked >= points.dt
    WHERE observed IS NOT NULL AND asked - points.dt <= 3600
)
SELECT model, lead_hours, count(*) AS n_cases, avg(abs(observed - temperature)) AS mae,
    avg(abs(observed - known)) AS persistence_mae, 1 - mae / nullif(persistence_mae, 0) AS skill
FROM cases GROUP BY model, lead_hours
