"""DuckDB SQL reference implementations of selected jobs, used in tests. IDs must be unique."""

PASSAGE_REMOVALS_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
        unnest(words) AS word
    FROM worded
), windows AS (
    SELECT *, if(place + 49 <= n_words, md5(string_agg(word, ' ') OVER ahead), NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM windows
), kept AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM worded LEFT JOIN (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept GROUP BY doc_id
) USING (doc_id)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest(list_transform(range(len(words) - width + 1),
            lambda n: array_to_string(words[n + 1:n + width], ' '))) AS passage
    FROM worded, (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item)
    WHERE width > 0 AND (NOT is_item OR width = least(len(words), 10))
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item,
        unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id, len(words)
"""

LINE_REMOVALS_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(string_split(text, chr(10)), 1) AS place,
        unnest(string_split(text, chr(10))) AS line
    FROM documents
), pairs AS (
    SELECT *, lead(line) OVER along AS next_line, lead(place) OVER along AS next_place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, place, place AS last_place FROM pairs
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, place) > 1
    UNION ALL
    SELECT doc_id, place, next_place FROM pairs WHERE next_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line, next_line ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS gone FROM later
)
SELECT doc_id, count(gone) AS n_removed_lines,
    if(count(line) > 0,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), ''), NULL) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
