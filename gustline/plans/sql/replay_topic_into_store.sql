-- uses: readings
SELECT * FROM (
    SELECT region, make_timestamp(dt * 1000000)::VARCHAR AS timestamp, temp, humidity, main,
        feed_id, msg_offset
    FROM readings WHERE region IS NOT NULL AND dt IS NOT NULL
    QUALIFY received = min(received) OVER (PARTITION BY region, dt)
) ANTI JOIN weather_history USING (region, timestamp)
