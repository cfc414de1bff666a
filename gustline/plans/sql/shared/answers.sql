-- uses: requests
WITH first_responses AS (
    SELECT station_id, dt, status, body FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY station_id, dt ORDER BY response_id) = 1
), judged AS (
    SELECT *,
        CASE WHEN status IS NULL THEN 'no_answer'
            WHEN status <> 200 THEN 'http_error'
            WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN 'ok'
            ELSE 'bad_body' END AS outcome
    FROM requests LEFT JOIN first_responses USING (station_id, dt)
)
SELECT *, bool_and(outcome = 'ok') OVER (PARTITION BY cycle_id, station_id) AS pair_ok FROM judged
