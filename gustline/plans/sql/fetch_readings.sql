-- uses: answers
SELECT cycle_id, station_id, slot, dt, status, body, outcome, pair_ok FROM answers
