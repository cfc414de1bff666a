-- uses: readings
WITH series AS (
    SELECT feed_id, region, dt, temp, lat, lon,
        row_number() OVER (PARTITION BY feed_id, region ORDER BY dt, msg_offset, pos) - 1 AS pos
    FROM readings WHERE region IS NOT NULL AND dt IS NOT NULL
), positions AS (
    SELECT feed_id, region, arg_min(lat, pos) AS latitude, arg_min(lon, pos) AS longitude
    FROM series WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
)
SELECT feed_id, region, pos, latitude, longitude, make_timestamp(dt * 1000000)::VARCHAR AS ds,
    temp AS y
FROM series JOIN positions USING (feed_id, region)
