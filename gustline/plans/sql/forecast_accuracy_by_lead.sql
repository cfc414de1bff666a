-- uses: scored_items
SELECT region, ceil((epoch_us(forecast_at) - epoch_us(requested_at)) / 9e8)::BIGINT AS lead_steps,
    count(*) AS n_forecasts, count(observed) AS n_scored,
    avg(temperature) FILTER (observed IS NOT NULL) AS mean_forecast,
    avg(observed) AS mean_observed, avg(abs(observed - temperature)) AS mae,
    sqrt(avg((observed - temperature) ^ 2)) AS rmse
FROM scored_items GROUP BY ALL
