-- uses: points
WITH places AS (
    SELECT region, radians(arg_min(lat, doc_id)) AS lat, radians(arg_min(lon, doc_id)) AS lon
    FROM points WHERE is_placed GROUP BY region
), neighbours AS (
    SELECT a.region, b.region AS neighbour FROM places AS a JOIN places AS b
        ON a.region <> b.region AND 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ^ 2
            + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) <= 50
), hours AS (
    SELECT region, date_trunc('hour', observed_at) AS hour_start, avg(temp) AS mean_temp
    FROM points GROUP BY ALL
)
SELECT own.region, own.hour_start, own.mean_temp, count(*) AS n_neighbours,
    median(other.mean_temp) AS neighbour_median,
    round(abs(own.mean_temp - neighbour_median), 6) > 4 AS suspect
FROM hours AS own JOIN neighbours USING (region)
JOIN hours AS other ON other.region = neighbour AND other.hour_start = own.hour_start
GROUP BY own.region, own.hour_start, own.mean_temp HAVING n_neighbours >= 3
