-- uses: items
WITH replies AS (
    SELECT DISTINCT *, reply_id IN (SELECT reply_id FROM items) AS usable FROM forecast_replies
), counted AS (
    SELECT *, sum(usable::INT) OVER series AS run, lead(requested_at) OVER series AS next_at
    FROM replies WINDOW series AS (PARTITION BY region ORDER BY requested_at, reply_id)
)
SELECT region, first(reply_id ORDER BY requested_at, reply_id) AS first_reply_id,
    first(status ORDER BY requested_at, reply_id) AS first_status,
    min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_failures,
    last(next_at ORDER BY requested_at, reply_id) AS recovered_at
FROM counted WHERE NOT usable GROUP BY region, run
