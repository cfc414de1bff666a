WITH documents AS (
    SELECT feed_id, msg_offset, sent_at,
        regexp_extract_all(decode(msg_value, 'replace'), '[\p{L}\p{Nd}_]+') AS words,
        len(words) AS n_words, count(*) OVER () AS n_documents, avg(n_words) OVER () AS mean_words
    FROM topic_messages WHERE n_words > 0
), postings AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_holding
    FROM (
        SELECT *, count(*) AS times
        FROM (SELECT * EXCLUDE (words), lower(unnest(words)) AS word FROM documents) GROUP BY ALL
    )
), terms AS (
    SELECT DISTINCT search, lower(unnest(regexp_extract_all(search, '[\p{L}\p{Nd}_]+'))) AS word
    FROM unnest(['Thunderstorm driving mist', 'amber CÔTE', 'hello, ping', 'Ovanesse data_rain_1h'])
        AS searches(search)
)
SELECT search, feed_id, msg_offset, sent_at, n_words, count(*)::INT AS n_matched,
    sum(ln(1 + (n_documents - n_holding + 0.5) / (n_holding + 0.5)) * 2.2 * times
        / (times + 1.2 * (0.25 + 0.75 * n_words / mean_words))) AS score
FROM postings JOIN terms USING (word) GROUP BY ALL
