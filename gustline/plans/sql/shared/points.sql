-- uses: keyed_history
SELECT * FROM keyed_history
WHERE is_plausible
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY region, dt)
