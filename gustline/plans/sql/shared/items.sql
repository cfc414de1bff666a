-- The predictions in successful replies, with `forecast_at` null unless the timestamp is valid.
WITH replies AS (
    SELECT DISTINCT reply_id, region, requested_at,
        json_extract(try_cast(body AS JSON), '$.predictions') AS predictions
    FROM forecast_replies WHERE status = 200
), listed AS (
    SELECT *, generate_subscripts(json_extract(predictions, '$[*]'), 1) - 1 AS pos,
        unnest(json_extract(predictions, '$[*]')) AS item
    FROM replies
    WHERE json_type(predictions) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(predictions, '$[*]'))
), typed AS (
    SELECT reply_id, pos, requested_at, region, item ->> 'timestamp' AS timestamp,
        try_cast((item -> 'temperature')::VARCHAR AS DOUBLE) AS temperature,
        item ->> 'model' AS model
    FROM listed
)
SELECT *,
    CASE WHEN strftime(try_cast(timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = timestamp
        THEN try_cast(timestamp AS TIMESTAMP) AT TIME ZONE 'UTC' END AS forecast_at,
    row_number() OVER (ORDER BY requested_at, reply_id, pos) AS received
FROM typed
