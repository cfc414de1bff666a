-- uses: keyed_history
WITH described AS (
    SELECT *, lower(trim(main, ' ')) AS sky FROM keyed_history WHERE main IS NOT NULL
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY region, dt)
), marked AS (
    SELECT *, (sky = lag(sky) OVER series AND dt - lag(dt) OVER series <= 1800) IS NOT TRUE AS starts,
        CASE WHEN lead(dt) OVER series - dt <= 1800 THEN lead(sky) OVER series END AS next_sky
    FROM described WINDOW series AS (PARTITION BY region ORDER BY dt)
)
SELECT region, min(observed_at) AS started_at, max(observed_at) AS ended_at, sky,
    count(*) AS n_rows, arg_max_null(next_sky, dt) AS next_sky
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY region ORDER BY dt) AS spell FROM marked)
GROUP BY region, spell, sky
