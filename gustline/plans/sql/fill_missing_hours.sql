-- uses: points
WITH places AS (
    SELECT *, min(region) OVER (PARTITION BY lat, lon) AS site
    FROM (
        SELECT region, radians(arg_min(lat, doc_id)) AS lat, radians(arg_min(lon, doc_id)) AS lon
        FROM points WHERE is_placed GROUP BY region
    )
), nearest AS (
    SELECT a.region, b.site AS neighbour,
        round(2 * 6371000 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ^ 2
            + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2)))) AS metres
    FROM places AS a JOIN places AS b ON b.region = b.site AND a.site <> b.site
    QUALIFY metres <= 100000
        AND row_number() OVER (PARTITION BY a.region ORDER BY metres, b.site) <= 3
), hours AS (
    SELECT region, site, date_trunc('hour', observed_at) AS hour_start, avg(temp) AS own
    FROM points JOIN places USING (region) GROUP BY ALL
), site_hours AS (
    SELECT site AS neighbour, hour_start, avg(own) AS other FROM hours GROUP BY ALL
), compared AS (
    SELECT region, neighbour, hour_start, epoch(hour_start) AS dt, other, own - other AS difference
    FROM nearest JOIN site_hours USING (neighbour) LEFT JOIN hours USING (region, hour_start)
), shared AS (
    SELECT * FROM compared WHERE difference IS NOT NULL
)
SELECT region, gap.hour_start,
    avg(gap.other + (a.difference * (b.dt - gap.dt) + b.difference * (gap.dt - a.dt))
        / (b.dt - a.dt)) AS temp,
    count(*) AS n_sites
FROM compared AS gap JOIN (
    SELECT region, neighbour, {dt: dt, difference: difference} AS a,
        lead(a) OVER (PARTITION BY region, neighbour ORDER BY dt) AS b
    FROM shared
) USING (region, neighbour)
WHERE a.dt < gap.dt AND gap.dt < b.dt
GROUP BY region, gap.hour_start
