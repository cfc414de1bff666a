"""SimHash near-duplicate detection, using Golay-code keys for candidate generation.

Only distinct fingerprints are linked, so exact duplicates collapse into one node. Near duplicates
create hot keys. To handle this skew, fingerprints are joined in blocks, block pairs are
repartitioned across all tasks, and each task emits only a spanning forest of its verified edges.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gustline.llm import golay
from gustline.llm.arrays import make_list_array
from gustline.llm.documents import find_unused_prefix, sliced_udf, text_hash
from gustline.operators.components import label_components, with_component
from gustline.operators.skew import repartition_across_cores, lookup_join
from gustline.session import materialize_as_parquet

_SEED = 42
_WHITESPACE_OR_END_PATTERN = re.compile(rb"\s|\Z")
_TEXT_STEP = 2**18
_BLOCK_SIZE = 2_048
_FINGERPRINTS_PER_TASK = 100_000
_MAX_BUFFERED_LINKS = 500_000
_MAX_DOC_ID = 2**63 - 1


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. Text with fewer than
    `shingle_words` words forms one shingle. Null text or text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def hash_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(text or b"", shingle_words) for text in raw_texts], pa.int64()
        )

    return sliced_udf(hash_batch, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint` and `component_id` for every row.

    Fingerprints within Hamming distance `max_distance` (0 to 3) are linked. `component_id` is the
    smallest id in the connected component. All texts with no words share a component. Rows with a
    null id are linked normally; a component with only null ids has a null `component_id`.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    members_df, canonical_df = _group_fingerprints(fingerprints_df, max_distance)
    labeled_df = lookup_join(members_df, canonical_df, ["component"])
    labeled_df = labeled_df.select("fingerprint", F.col("doc_id").alias("component_id"))
    return lookup_join(fingerprints_df, labeled_df, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`.

    Null ids sort last. Ties are broken by text hash, then by the remaining columns.
    """
    _, canonical_df = _group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    prefix = find_unused_prefix(docs)
    join_keys = [prefix + "id", prefix + "unnamed", prefix + "hash"]

    def with_join_keys(df: DataFrame, hash_col: Column) -> DataFrame:
        key_exprs = (
            F.coalesce("doc_id", F.lit(_MAX_DOC_ID)),
            F.isnull("doc_id"),
            hash_col,
        )
        return df.withColumns(dict(zip(join_keys, key_exprs, strict=True)))

    # The window and the join use the same keys, so the texts are shuffled only once.
    tiebreaker = F.to_json(F.struct(docs.colRegex("`(?!text$).*`")))
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(prefix + "others")
    )
    keyed_df = with_join_keys(
        docs.withColumn(prefix + "others", tiebreaker), text_hash()
    )
    deduped_df = keyed_df.withColumn(prefix + "copy", row_number).filter(
        F.col(prefix + "copy") == 1
    )
    result_df = deduped_df.join(
        with_join_keys(canonical_df, F.col("text_hash")).select(*join_keys),
        join_keys,
        "left_semi",
    )
    return result_df.drop(*join_keys, prefix + "others", prefix + "copy")


def link_fingerprints(distinct_df: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs within `max_distance`."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"The keys cover distances from 0 to {golay.MAX_DISTANCE}.")
    # Each fingerprint expands to about 100 keys, which AQE can't infer from the input size.
    n_cores = distinct_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, distinct_df.count() // _FINGERPRINTS_PER_TASK)
    # Similar fingerprints tend to be adjacent when sorted, so they end up in the same blocks.
    sorted_df = distinct_df.select("fingerprint").repartitionByRange(
        n_partitions, "fingerprint"
    )
    sorted_df = sorted_df.sortWithinPartitions("fingerprint")
    homes_df = sorted_df.mapInArrow(
        partial(_build_candidate_blocks, "homes"), "key bigint, homes array<bigint>"
    )
    probes_df = sorted_df.mapInArrow(
        partial(_build_candidate_blocks, "probes"), "key bigint, probes array<bigint>"
    )
    is_self_pair = (F.size("homes") == 1) & (F.col("homes") == F.col("probes"))
    candidates_df = probes_df.join(homes_df, "key").filter(
        ~is_self_pair & (_distance_lower_bound() <= max_distance)
    )
    balanced_df = repartition_across_cores(candidates_df.drop("key"))
    return balanced_df.mapInArrow(
        partial(_verify_candidate_links, max_distance), "a bigint, b bigint"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = fingerprint("text", shingle_words)
    return materialize_as_parquet(
        docs.select("doc_id", text_hash(), simhash.alias("fingerprint"))
    )


def _group_fingerprints(
    df: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's `component` and each component's canonical row key."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = materialize_as_parquet(
        df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges_df = materialize_as_parquet(link_fingerprints(distinct_df, max_distance))
    nodes_df = distinct_df.withColumn("node", F.col("fingerprint"))
    members_df = materialize_as_parquet(with_component(nodes_df, edges_df).drop("node"))
    canonical_df = members_df.groupBy("component").agg(F.min("first").alias("first"))
    return members_df.drop("first"), canonical_df.select(
        "component", "first.doc_id", "first.text_hash"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    majority_bits = np.packbits(2 * bit_counts > n_shingles, bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of a text in bounded-size chunks."""
    words, n_words, start = [], 0, 0
    while start < len(text):
        end = _WHITESPACE_OR_END_PATTERN.search(text, start + _TEXT_STEP).end()
        chunk_words = text[start:end].lower().split()
        words = words[max(len(words) - width + 1, 0) :] + chunk_words
        yield map(
            b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
        )
        n_words, start = n_words + len(chunk_words), end
    if 0 < n_words < width:
        yield iter([b" ".join(words)])


def _build_candidate_blocks(
    side: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group fingerprints by home or probe key into blocks of at most `_BLOCK_SIZE`.

    Nearby fingerprints each generate the other's home key, so a fingerprint only needs to probe
    keys greater than or equal to its own home key.
    """
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_SIZE):
            fingerprints = batch["fingerprint"][start : start + _BLOCK_SIZE].to_numpy()
            families = golay.compute_key_families(fingerprints)
            if side == "homes":
                key_matrix = np.hstack([keys[:, :1] for keys in families])
            else:
                key_matrix = np.hstack(
                    [np.where(keys >= keys[:, :1], keys, -1) for keys in families]
                )
            rows, cols = np.nonzero(key_matrix >= 0)
            keys = key_matrix[rows, cols]
            order = np.argsort(keys)
            block_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            blocks = make_list_array(
                np.append(block_starts, len(order)), fingerprints[rows[order]]
            )
            yield pa.record_batch({"key": keys[order[block_starts]], side: blocks})


def _distance_lower_bound() -> Column:
    """Return a lower bound on the Hamming distance between the `probes` and `homes` blocks.

    Counts the bits that differ in every pair. The bound is exact for single-fingerprint blocks.
    """

    def differing_bits(ones_col: str, zeros_col: str) -> Column:
        common_bits = F.aggregate(
            ones_col, F.lit(-1).cast("bigint"), lambda acc, x: acc.bitwiseAND(x)
        )
        return F.aggregate(
            zeros_col, common_bits, lambda acc, x: acc.bitwiseAND(F.bitwise_not(x))
        )

    return F.bit_count(
        differing_bits("probes", "homes").bitwiseOR(differing_bits("homes", "probes"))
    )


def _verify_candidate_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer, n_buffered = [], 0
    for batch in batches:
        columns = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("probes", "homes")
        )
        for probes, homes in zip(*columns, strict=True):
            distances = np.bitwise_count((probes[:, None] ^ homes).view(np.uint64))
            probe_indices, home_indices = np.nonzero(distances <= max_distance)
            edge_buffer.append(
                np.column_stack([probes[probe_indices], homes[home_indices]])
            )
            n_buffered += len(probe_indices) + 1
            if n_buffered >= _MAX_BUFFERED_LINKS:
                yield _build_spanning_forest(edge_buffer)
                edge_buffer, n_buffered = [], 0
    if edge_buffer:
        yield _build_spanning_forest(edge_buffer)


def _build_spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
    components = label_components(np.concatenate(edges), seed=0)
    leaves = components[components.node != components.label]
    return pa.record_batch({"a": leaves.node.to_numpy(), "b": leaves.label.to_numpy()})
