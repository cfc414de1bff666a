"""Deduplication of runs of lines using a suffix array. No Python code runs on the executors.

Lines are mapped to ids by a 128-bit hash. A unique line can't be part of a repeat, so each document
is split into sequences of repeated lines, and only those are sorted. Suffixes that begin with the
same run are adjacent in the array: each longest common prefix (LCP) interval holds all occurrences
of one run, which can't be extended without losing an occurrence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    join_on_doc_key,
    find_unused_prefix,
    select_keyed_texts,
)
from gustline.llm.spans import merge_spans
from gustline.llm.suffix_array import (
    with_rank,
    build_suffix_array,
    with_interval,
    with_lcp,
)
from gustline.operators.skew import lookup_join
from gustline.session import materialize_as_parquet

_LINE_HASH_COLUMNS = ("high", "low")


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove each run of at least `min_lines` lines that also starts at an earlier position.

    Replaces `text`, and adds `n_removed_lines` and `removed_runs` (zero-based, end-exclusive ranges
    of input line numbers). Lines are split at `\\n` and compared exactly. Blank lines neither count
    towards a run nor interrupt it, and are removed only when inside one.

    Positions are ordered by `doc_id`, text hash and line number, so a run may repeat within a
    document. Rows with the same id and text are one document and get the same result. Rows with
    a null id or text are unchanged. A text becomes empty if all of its lines are removed.
    """
    return _remove_repeated_runs(docs, min_lines, "n_removed_lines", "removed_runs")


def strip_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Like `remove_repeated_lines`, but only updates `text` and adds no columns."""
    temp_cols = [find_unused_prefix(docs) + name for name in ("count", "runs")]
    return _remove_repeated_runs(docs, min_lines, *temp_cols).drop(*temp_cols)


def find_repeated_runs(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Find every occurrence of a run of lines after its first. Occurrences may overlap.

    Each row has the document key, the run's `start` and `end` line, its non-blank line count
    (`n_lines`), and the `source_id` and `source_start` of its first occurrence.
    """
    if min_lines < 1:
        raise ValueError("A run needs at least one line.")
    suffixes = materialize_as_parquet(
        with_lcp(build_suffix_array(_build_repeated_line_sequences(docs, min_lines)))
    )
    duplicates = _find_duplicate_occurrences(suffixes, max(min_lines, 2))
    if min_lines == 1:
        # A single-line interval subsumes the longer runs in it, and only those span blank lines.
        duplicates = duplicates.unionByName(
            _find_duplicate_occurrences(suffixes, 1).filter("n_lines = 1")
        )
    ends = suffixes.select("sequence", "position", (F.col("line") + 1).alias("end"))
    key_cols = (F.col("sequence")[name].alias(name) for name in DOC_KEY)
    runs = duplicates.join(ends, ["sequence", "position"])
    return runs.select(
        *key_cols, "start", "end", "n_lines", "source_id", "source_start"
    )


def _find_duplicate_occurrences(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return all but the first occurrence per LCP interval, with the `position` of their last line."""
    interval_suffixes = with_interval(suffixes, min_lines)
    intervals = interval_suffixes.groupBy("interval").agg(
        F.min(F.when(F.col("lcp") >= min_lines, F.col("lcp"))).alias("n_lines"),
        F.min(F.struct("sequence", "line")).alias("source"),
    )
    occurrences = lookup_join(
        interval_suffixes, intervals.dropna(subset="n_lines"), ["interval"], "inner"
    )
    return occurrences.filter(F.struct("sequence", "line") != F.col("source")).select(
        "sequence",
        (F.col("position") + F.col("n_lines") - 1).alias("position"),
        F.col("line").alias("start"),
        "n_lines",
        F.col("source.sequence.doc_id").alias("source_id"),
        F.col("source.line").alias("source_start"),
    )


def _remove_repeated_runs(
    docs: DataFrame, min_lines: int, count_col: str, runs_col: str
) -> DataFrame:
    merged_runs = merge_spans(find_repeated_runs(docs, min_lines), DOC_KEY)
    return join_on_doc_key(
        docs, merged_runs.withColumnsRenamed({"length": count_col, "spans": runs_col})
    ).withColumns(
        {
            "text": F.when(F.isnull(runs_col), F.col("text")).otherwise(
                _remove_runs_from_text(F.col(runs_col))
            ),
            count_col: F.coalesce(count_col, F.lit(0)),
            runs_col: F.coalesce(runs_col, F.array()),
        }
    )


def _build_repeated_line_sequences(docs: DataFrame, min_lines: int) -> DataFrame:
    """Build sequences of ids for consecutive repeated lines, keeping each `line` number."""
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    exploded = texts.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    hashes = F.xxhash64("content").alias("high"), F.xxhash64(F.lit(1), "content").alias(
        "low"
    )
    lines = materialize_as_parquet(
        exploded.filter(F.col("content").rlike(WORD_PATTERN)).select(
            *DOC_KEY, "line", *hashes
        )
    )
    repeated_hashes = (
        lines.groupBy(*_LINE_HASH_COLUMNS).count().filter("count > 1").drop("count")
    )
    symbols = with_rank(repeated_hashes, _LINE_HASH_COLUMNS).withColumnRenamed(
        "rank", "symbol"
    )
    line_symbols = (
        lookup_join(lines, symbols, _LINE_HASH_COLUMNS)
        .select(*DOC_KEY, "line", "symbol")
        .distinct()
    )

    sequence_id = F.count_if(F.isnull("symbol")).over(
        Window.partitionBy(*DOC_KEY).orderBy("line")
    )
    repeated_lines = line_symbols.withColumn("stretch", sequence_id).dropna(
        subset="symbol"
    )
    sequence_window = Window.partitionBy(*DOC_KEY, "stretch")
    position = F.row_number().over(sequence_window.orderBy("line")) - 1
    repeated_lines = repeated_lines.withColumns(
        {"position": position, "size": F.count("*").over(sequence_window).cast("int")}
    )
    return repeated_lines.filter(F.col("size") >= min_lines).select(
        F.struct(*DOC_KEY, "stretch").alias("sequence"),
        "position",
        "symbol",
        (F.col("size") - F.col("position")).alias("n_left"),
        "line",
    )


def _remove_runs_from_text(runs: Column) -> Column:
    """Return the text without the lines in `runs`, which must be sorted and non-overlapping."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.size(lines))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per slice.
    return F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
