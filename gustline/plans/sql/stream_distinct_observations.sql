-- uses: readings
SELECT region, to_timestamp(dt) AS observed_at, temp, humidity, main, feed_id, msg_offset
FROM readings WHERE region IS NOT NULL AND floor(epoch(sent_at)) - dt <= 3600
QUALIFY received = min(received) OVER (PARTITION BY region, dt)
