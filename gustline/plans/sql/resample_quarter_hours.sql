-- uses: points
WITH steps AS (
    SELECT region, dt, temp, lead(dt) OVER series AS next_dt, lead(temp) OVER series AS next_temp
    FROM points WINDOW series AS (PARTITION BY region ORDER BY dt)
)
SELECT region, observed_at AS grid_at, temp, 0 AS gap_s FROM points WHERE dt % 900 = 0
UNION ALL
SELECT region, to_timestamp(mark),
    (temp * (next_dt - mark) + next_temp * (mark - dt)) / (next_dt - dt), next_dt - dt
FROM (
    SELECT *, unnest(range(floor(dt / 900)::BIGINT * 900 + 900, next_dt, 900)) AS mark
    FROM steps WHERE next_dt - dt <= 3600
)
