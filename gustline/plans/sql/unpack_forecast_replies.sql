-- uses: items
SELECT reply_id, pos, requested_at, region, timestamp, temperature, model FROM items
