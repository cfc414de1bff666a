-- uses: items
WITH changes AS (
    SELECT * FROM items WHERE forecast_at IS NOT NULL
    WINDOW forecast AS (PARTITION BY region, forecast_at ORDER BY received)
    QUALIFY row_number() OVER forecast = 1
        OR temperature IS DISTINCT FROM lag(temperature) OVER forecast
)
SELECT region, forecast_at, row_number() OVER forecast AS version, temperature, reply_id,
    requested_at AS valid_from, lead(requested_at) OVER forecast AS valid_to
FROM changes
WINDOW forecast AS (PARTITION BY region, forecast_at ORDER BY received)
