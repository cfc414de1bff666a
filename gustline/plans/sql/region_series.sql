-- uses: keyed_history
SELECT doc_id, row_number() OVER (ORDER BY timestamp, doc_id) AS seq, timestamp AS ds,
    CASE WHEN isfinite(temp) THEN temp END AS y
FROM keyed_history WHERE region = 'Port Ovanesse'
