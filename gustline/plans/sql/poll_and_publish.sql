-- uses: published
SELECT * FROM published
