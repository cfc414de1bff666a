-- uses: points
SELECT region, observed_at, doc_id, temp, lag(temp) OVER series AS previous_temp,
    lead(temp) OVER series AS next_temp
FROM points
WINDOW series AS (PARTITION BY region ORDER BY dt)
QUALIFY dt - lag(dt) OVER series <= 1800 AND lead(dt) OVER series - dt <= 1800 AND (
    round(temp - previous_temp, 6) > 5 AND round(temp - next_temp, 6) > 5
    OR round(previous_temp - temp, 6) > 5 AND round(next_temp - temp, 6) > 5
)
