-- uses: incoming
SELECT prediction_id, region, timestamp,
    CASE WHEN n_items IS NULL THEN held.temperature ELSE incoming.temperature END AS temperature,
    CASE WHEN prediction_id IS NULL THEN incoming.model ELSE held.model END AS model
FROM stored_predictions AS held FULL JOIN incoming USING (region, timestamp)
