-- uses: readings
SELECT feed_id, count(*) AS n_readings, count(*) FILTER (age > 1200) AS n_old,
    max(age) AS max_age_s, count(*) FILTER (behind > 0) AS n_out_of_order, max(behind) AS max_lag_s
FROM (
    SELECT feed_id, floor(epoch(sent_at))::BIGINT - dt AS age,
        greatest(0, max(dt) OVER earlier - dt) AS behind
    FROM readings WHERE dt IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY feed_id ORDER BY msg_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY feed_id
