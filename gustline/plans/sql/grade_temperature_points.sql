-- uses: points
WITH marked AS (
    SELECT region, dt, observed_at, temp,
        dt - lag(dt) OVER series <= 1800 AS follows, lead(dt) OVER series - dt <= 1800 AS precedes,
        round(temp - lag(temp) OVER series, 6) AS rise,
        round(temp - lead(temp) OVER series, 6) AS fall,
        (temp = lag(temp) OVER series AND follows) IS TRUE AS repeats
    FROM points WINDOW series AS (PARTITION BY region ORDER BY dt)
), numbered AS (
    SELECT *, sum((NOT repeats)::INT) OVER (PARTITION BY region ORDER BY dt) AS run FROM marked
)
SELECT region, observed_at, (observed_at AT TIME ZONE 'UTC')::DATE AS obs_date, temp,
    CASE WHEN follows AND precedes AND (least(rise, fall) > 5 OR greatest(rise, fall) < -5)
            THEN 'spike'
        WHEN repeats AND max(dt) OVER same_run - min(dt) OVER same_run >= 7200 THEN 'frozen'
        ELSE 'good' END AS grade
FROM numbered WINDOW same_run AS (PARTITION BY region, run)
