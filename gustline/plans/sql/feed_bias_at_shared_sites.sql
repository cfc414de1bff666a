-- uses: readings
WITH means AS (
    SELECT feed_id, region, floor(dt / 900) AS slot, avg(temp) AS temp
    FROM (SELECT DISTINCT feed_id, region, dt, temp FROM readings WHERE temp BETWEEN -90 AND 60)
    GROUP BY ALL
), differences AS (
    SELECT own.feed_id, region, own.temp - avg(other.temp) AS difference
    FROM means AS own JOIN means AS other USING (region, slot)
    WHERE own.feed_id <> other.feed_id
    GROUP BY own.feed_id, region, slot, own.temp
)
SELECT feed_id, count(DISTINCT region) AS n_regions, count(*) AS n_comparisons,
    avg(difference) AS bias, sqrt(avg(difference ^ 2)) AS rmse
FROM differences GROUP BY feed_id
