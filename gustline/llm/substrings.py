"""Cross-document deduplication of long passages using a compacted De Bruijn graph.

Each sequence of k words (a k-mer) is an edge from its first k - 1 words to its last k - 1. A shared
passage is a path of repeated edges that branches where the documents diverge.

1. Group consecutive k-mers into segments with a common minimizer. Drop segments whose minimizer
   occurs in only one document, as they cannot be duplicates. If all segments of a minimizer are
   identical, there is no branch and the segment is one long edge. Split the rest into k-mers.
2. Aggregate the edges into a graph, recording the position of each edge's first occurrence.
3. Build unitigs by joining each edge to its predecessor if there is no branch between them.
4. Compute a digest of each unitig's first occurrence. A later occurrence is removed only if its
   digest matches, so k-mer hash collisions cannot remove text.

All aggregations combine rows before the shuffle, and lists are only collected per document.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm import kmers
from gustline.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    find_unused_prefix,
    select_keyed_texts,
    sliced_udf,
    text_hash,
    with_struct_fields,
)
from gustline.operators.skew import lookup_join
from gustline.session import materialize_as_parquet

_EDGE_KEY = ("anchor", "kmer")
_FORK_BEFORE, _FORK_AFTER = 1, 2

_SEGMENTS_TYPE = "array<struct<start int, n_kmers int, anchor bigint, shape bigint>>"
_KMERS_TYPE = (
    "array<struct<start int, anchor bigint, kmer bigint, before bigint, after bigint>>"
)
_RESULT_SCHEMA = (
    "text string, n_removed bigint, removed_spans array<struct<start int, end int>>"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in a document with a lower ID.

    Words are split on ASCII whitespace and compared exactly. Matches are based on the original
    input. Replaces `text` and adds `n_removed` and `removed_spans` (zero-based, end-exclusive
    ranges of input word indices). Whitespace in the remaining text is preserved.

    Duplicates within a document or among rows with the same ID are ignored. Rows with a null ID
    have no ordering relative to other rows and are left unchanged, as are null and short texts.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word.")
    texts = docs.select("doc_id", "text")
    occurrences = find_edge_occurrences(texts, min_words)
    source_digests = _compute_unitig_digests(
        texts, build_unitigs(occurrences, min_words)
    )

    # Unitigs do not branch, so matching the first edge is enough to locate the whole unitig.
    duplicates = lookup_join(occurrences, source_digests, _EDGE_KEY, "inner")
    # Without the coalesce, Spark would infer a filter on the texts and shuffle them again.
    duplicates = duplicates.filter(
        F.coalesce(F.col("doc_id") > F.col("source_id"), F.lit(False))
    )
    spans_col = find_unused_prefix(docs) + "copies"
    candidates = duplicates.groupBy(*DOC_KEY).agg(
        _collect_sorted_distinct("start", "n_words", "digest").alias(spans_col)
    )
    remove_udf = sliced_udf(kmers.cut_verified, _RESULT_SCHEMA)
    return with_struct_fields(
        join_on_doc_key(docs, candidates), remove_udf("text", spans_col)
    ).drop(spans_col)


def find_edge_occurrences(texts: DataFrame, k: int) -> DataFrame:
    """Return the positions and adjacent words of edges that may occur in multiple documents."""
    segment_udf = sliced_udf(partial(kmers.segments, k), _SEGMENTS_TYPE)
    keyed_texts = select_keyed_texts(texts).filter(F.col("doc_id").isNotNull())
    segments = keyed_texts.select(*DOC_KEY, F.inline(segment_udf("text")))
    anchors = segments.groupBy("anchor").agg(
        _has_multiple_values("doc_id").alias("shared"),
        _has_multiple_values("shape").alias("forks"),
    )
    anchors = anchors.filter("shared").drop("shared")
    shared_segments = materialize_as_parquet(
        lookup_join(segments.drop("shape"), anchors, ["anchor"], "inner")
    )

    branching_by_doc = shared_segments.filter("forks").groupBy(*DOC_KEY)
    runs = branching_by_doc.agg(
        _collect_sorted_distinct("start", "n_kmers", "anchor").alias("runs")
    )
    split_udf = sliced_udf(partial(kmers.single_kmers, k), _KMERS_TYPE)
    kmer_edges = join_on_doc_key(texts, runs, "inner").withColumn(
        "text_hash", text_hash()
    )
    kmer_edges = kmer_edges.select(
        *DOC_KEY, F.lit(1).alias("n_kmers"), F.inline(split_udf("text", "runs"))
    )
    defaults = dict.fromkeys(("kmer", "before", "after"), F.lit(0).cast("bigint"))
    return kmer_edges.unionByName(
        shared_segments.filter("NOT forks").drop("forks").withColumns(defaults)
    )


def build_unitigs(occurrences: DataFrame, k: int) -> DataFrame:
    """Return the first edge, first position and `n_words` of each unitig.

    A unitig is a maximal non-branching path of repeated edges. Any document that enters it contains
    the rest of it, so its edges are contiguous in the earliest such document. Their positions there
    order a path of any length in a single pass.
    """
    fork_before, fork_after = (
        _has_multiple_values(side).cast("int") for side in ("before", "after")
    )
    graph = occurrences.groupBy(*_EDGE_KEY).agg(
        F.min(F.struct(*DOC_KEY, "start", "n_kmers")).alias("first"),
        F.max("doc_id").alias("last_id"),
        (fork_before * _FORK_BEFORE + fork_after * _FORK_AFTER).alias("forks"),
    )
    edges = graph.filter("first.doc_id < last_id").select(
        *_EDGE_KEY, "first.*", "forks"
    )
    successors = edges.filter(F.col("forks").bitwiseAND(_FORK_AFTER) == 0).select(
        *DOC_KEY,
        (F.col("start") + F.col("n_kmers")).alias("start"),
        F.lit(True).alias("led_to"),
    )
    extends_path = F.col("led_to").isNotNull() & (
        F.col("forks").bitwiseAND(_FORK_BEFORE) == 0
    )
    path_start = F.max(F.when(~extends_path, F.col("start"))).over(
        Window.partitionBy(*DOC_KEY).orderBy("start")
    )
    paths = edges.join(successors, [*DOC_KEY, "start"], "left").withColumn(
        "path", path_start
    )
    unitigs = paths.groupBy(*DOC_KEY, "path").agg(
        *(F.min_by(col_name, "start").alias(col_name) for col_name in _EDGE_KEY),
        (F.sum("n_kmers") + k - 1).cast("int").alias("n_words"),
    )
    return unitigs.withColumnRenamed("path", "start")


def _compute_unitig_digests(texts: DataFrame, unitigs: DataFrame) -> DataFrame:
    """Compute each unitig's `digest` from the earliest document that contains it (`source_id`)."""
    spans_by_doc = unitigs.groupBy(*DOC_KEY).agg(
        _collect_sorted_distinct("start", "n_words", *_EDGE_KEY).alias("path")
    )
    digest_udf = sliced_udf(kmers.span_digests, "array<binary>")
    sources = join_on_doc_key(texts, spans_by_doc, "inner").withColumn(
        "digest", digest_udf("text", "path")
    )
    digests = sources.select("doc_id", F.inline(F.arrays_zip("path", "digest")))
    digests = digests.select(F.col("doc_id").alias("source_id"), "path.*", "digest")
    return digests.drop("start").distinct()


def _has_multiple_values(col_name: str) -> Column:
    return F.min(col_name) != F.max(col_name)


def _collect_sorted_distinct(*col_names: str) -> Column:
    """Collect a sorted array of distinct structs, so duplicate document rows have no effect."""
    return F.sort_array(F.collect_set(F.struct(*col_names)))
