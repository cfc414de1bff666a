"""Detect benchmark contamination by Wu-Manber search for word windows (n-grams) of benchmark items.

The search tables are broadcast to avoid shuffling the texts. A benchmark too large for a single
broadcast is searched in multiple passes, each covering one shard of its windows.
"""

import string
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import TextBatch, WordBatch, make_list_array, make_struct_array
from gustline.llm.documents import (
    WorkerCachedModel,
    find_unused_prefix,
    sliced_udf,
    sanitize_text,
)
from gustline.llm.spans import merge_spans
from gustline.llm.wu_manber import WuManber
from gustline.operators.columns import with_parsed
from gustline.session import materialize_as_parquet

# Words are runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(range(128)).translate(
    None, (string.digits + string.ascii_lowercase).encode()
)

_TABLE_BYTES_PER_WORD = 16
_SEARCH_RESULT_SCHEMA = (
    "n_words bigint, hits array<struct<start int, end int, window string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    pass_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hit_spans` and sorted `item_ids` for each input row.

    `benchmark` has columns `item_id` and `text`. ASCII letters are lowercased, and text is split on
    ASCII punctuation and whitespace. A window is `window_words` consecutive words of an item, or
    the whole item if it is shorter. `hit_spans` are the zero-based, end-exclusive word ranges
    covered by matches, and `n_hit` is their total length. `pass_bytes` limits the size of the
    search tables per pass.

    Null or empty documents and items never match. An item with a null id produces hits but is
    omitted from `item_ids`, and duplicate items are listed once. Each row is matched on its own
    text, independently of other rows.
    """
    windows = materialize_as_parquet(build_benchmark_windows(benchmark, window_words))
    with_hits = _with_search_hits(
        docs.select("doc_id", "text"), "found", windows, pass_bytes
    )
    row_id = F.monotonically_increasing_id().alias("row")
    results = materialize_as_parquet(with_hits.select(row_id, "doc_id", "found.*"))
    matched_windows = results.select(
        "row", F.explode(F.array_distinct("hits.window")).alias("window")
    )
    matched_items = matched_windows.join(windows, "window").groupBy("row")
    matched_items = matched_items.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    spans = merge_spans(results.select("row", F.inline("hits")), ["row"])
    return results.join(matched_items.join(spans, "row"), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("length", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    pass_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Drop rows for which `find_contamination` reports a hit, leaving the columns unchanged."""
    result_col = find_unused_prefix(docs) + "found"
    with_hits = _with_search_hits(
        docs, result_col, build_benchmark_windows(benchmark, window_words), pass_bytes
    )
    return with_hits.filter(F.size(F.col(result_col)["hits"]) == 0).drop(result_col)


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (`item_id`, `window`) pairs, with each window's `width` in words."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    lowercased = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    items = with_parsed(benchmark, "words", words).filter(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(window_words))
    starts = items.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words") - width + 1))
    )
    window = F.array_join(F.slice("words", F.col("start"), width), " ")
    return starts.select(
        "item_id", window.alias("window"), width.alias("width")
    ).distinct()


def _with_search_hits(
    docs: DataFrame, result_col: str, windows: DataFrame, pass_bytes: int
) -> DataFrame:
    """Add the struct column `result_col` containing `n_words` and the `hits` from all passes."""
    patterns = windows.select("window", "width").distinct()
    pattern_bytes = 2 * F.octet_length("window") + _TABLE_BYTES_PER_WORD * F.col(
        "width"
    )
    n_passes = max(
        ceil((patterns.agg(F.sum(pattern_bytes)).first()[0] or 0) / pass_bytes), 1
    )
    for pass_index in range(n_passes):
        shard = patterns.filter(
            F.pmod(F.xxhash64("window"), F.lit(n_passes)) == pass_index
        ).toArrow()
        tables = [
            WuManber(
                shard.filter(pc.field("width") == width)["window"].combine_chunks(),
                width,
            )
            for width in shard["width"].unique().to_pylist()
        ]
        search_udf = sliced_udf(
            partial(_search_batch, WorkerCachedModel(docs.sparkSession, tables)),
            _SEARCH_RESULT_SCHEMA,
        )
        result = search_udf(sanitize_text())
        if pass_index:
            # Run each pass as a separate job so a worker holds only one set of tables at a time.
            docs = materialize_as_parquet(docs)
            result = result.withField(
                "hits", F.concat(F.col(result_col)["hits"], result["hits"])
            )
        docs = docs.withColumn(result_col, result)
    return docs


def _search_batch(
    tables: WorkerCachedModel[list[WuManber]], texts: pa.Array
) -> pa.StructArray:
    words = WordBatch(TextBatch(pc.ascii_lower(texts)), _SEPARATORS)
    starts = [np.zeros(0, int)]
    widths = [np.zeros(0, int)]
    windows = [pa.array([], pa.string())]
    for table in tables.get():
        match_starts, pattern_indices = table.search(words)
        starts.append(match_starts)
        widths.append(np.full(len(match_starts), table.width))
        windows.append(table.patterns.take(pattern_indices).cast(pa.string()))
    order = np.argsort(np.concatenate(starts))
    positions = np.concatenate(starts)[order]
    relative_starts = positions - words.bounds[words.text_of(positions)]
    hits = make_struct_array(
        start=relative_starts.astype(np.int32),
        end=(relative_starts + np.concatenate(widths)[order]).astype(np.int32),
        window=pa.concat_arrays(windows).take(order),
    )
    return make_struct_array(
        n_words=words.counts,
        hits=make_list_array(np.searchsorted(positions, words.bounds), hits),
    )
