-- uses: arrivals
WITH spans AS (
    SELECT *, coalesce(next_at, as_of) AS until,
        unnest(generate_series(date_trunc('day', arrived_at), until, INTERVAL 1 DAY)) AS midnight
    FROM arrivals
), clipped AS (
    SELECT *, epoch_us(least(until, midnight + INTERVAL 1 DAY)) AS until_us FROM spans
)
SELECT feed_id, midnight::DATE AS log_date, count(*) FILTER (arrived_at >= midnight) AS n_arrivals,
    sum(until_us - epoch_us(greatest(arrived_at, midnight))) / 1e6 AS watched_s,
    sum(greatest(0, until_us - epoch_us(greatest(deadline, midnight)))) / 1e6 AS late_s,
    1 - late_s / nullif(watched_s, 0) AS uptime
FROM clipped GROUP BY feed_id, midnight HAVING watched_s > 0
