-- uses: keyed_history
WITH located AS (
    SELECT * FROM keyed_history WHERE is_placed
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY region, dt)
)
SELECT region, unnest(range(start + 900, finish, 900)) AS dt, lat, lon,
    to_timestamp(start) AS gap_start, to_timestamp(finish) AS gap_end
FROM (SELECT *, dt AS start, lead(dt) OVER (PARTITION BY region ORDER BY dt) AS finish FROM located)
