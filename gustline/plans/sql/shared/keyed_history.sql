-- uses: timed_history
SELECT * FROM timed_history WHERE region IS NOT NULL AND dt IS NOT NULL
