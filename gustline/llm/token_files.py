"""Write and read token IDs as compact binary shards for training.

IDs are replaced by their frequency rank in the corpus, most frequent first, so common tokens take
one byte in the variable-length `vbyte` encoding. Texts are tokenized once into draft blocks, which
are re-encoded when the global ranks are known. The output folder contains:

- `manifest.json`, written last: the token ID for each rank and the token offset of each shard.
- `shards/*.bin`: concatenated blocks. Each block is little-endian and holds the document and token
  counts (uint32 each); each document's ID (int64), token count (uint32) and a flag byte that is 1
  for a null ID; the control bytes; and the data bytes.
- `index`: a Parquet table with the file, byte range, CRC-32 and token offset of each block.

Each task attempt writes its own file, and only files listed in the index are valid. A failed or
duplicate attempt can leave an orphan file, but cannot corrupt the output.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gustline.llm import vbyte
from gustline.llm.arrays import (
    lengths_to_bounds,
    make_list_array,
    pack_binary_array,
    make_struct_array,
)
from gustline.llm.documents import (
    DOC_KEY,
    WorkerCachedModel,
    iter_slice_bounds,
    text_hash,
    sanitize_text,
)
from gustline.llm.tokenizing import DocumentTokenizer
from gustline.session import materialize_as_parquet
from gustline.sources.files import Folder

_MANIFEST_FILE = "manifest.json"
_FORMAT_VERSION = 1
_DRAFT_BLOCK_SCHEMA = "shard bigint, start bigint, block binary, counts array<struct<id bigint, n bigint>>"
_INDEX_TYPE = pa.struct(
    {"file": pa.string()}
    | dict.fromkeys(("shard", "offset", "size", "crc", "start", "n_tokens"), pa.int64())
)
_HEADER_DTYPE = np.dtype([("n_docs", "<u4"), ("n_tokens", "<u4")])
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("unnamed", "?")])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each row, append `end_id`, and write the tokens to a new `folder` in `doc_id` order.

    `tokenizer_path` is a `tokenizers` library file, and `folder` must be on a file system
    accessible to both Spark and Arrow. A null or empty text is encoded as just `end_id`. Null
    document IDs sort last, and rows with the same ID are all written, ordered by text hash. A
    heavily duplicated row is spread across multiple shards.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.exists("index"):
        raise FileExistsError(f"{target.path} holds token files already.")
    tokenizer = WorkerCachedModel(spark, DocumentTokenizer(tokenizer_path, end_id))
    texts = docs.select("doc_id", text_hash(), sanitize_text().alias("text"))
    # Duplicate rows can be in any order, so salt by input partition to spread them across shards.
    texts = texts.withColumn("origin", F.spark_partition_id())
    sort_cols = [F.col(col_name).asc_nulls_last() for col_name in (*DOC_KEY, "origin")]
    sorted_texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    drafts = materialize_as_parquet(
        sorted_texts.mapInArrow(
            partial(_encode_draft_blocks, tokenizer), _DRAFT_BLOCK_SCHEMA
        )
    )

    frequencies = (
        drafts.select(F.inline("counts"))
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    ids_by_rank = frequencies.sort_by([("n", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()
    write_partition = partial(_write_shards, ids_by_rank, target.uri_of("shards"))
    drafts.mapInArrow(write_partition, from_arrow_type(_INDEX_TYPE)).write.parquet(
        target.path_of("index")
    )

    shard_sizes = dict(
        _read_index(spark, target).groupBy("shard").sum("n_tokens").collect()
    )
    shard_starts = lengths_to_bounds(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)]
    )
    manifest = {
        "format": _FORMAT_VERSION,
        "end_id": end_id,
        "n_tokens": int(shard_starts[-1]),
        "shard_starts": shard_starts[:-1].tolist(),
        "ids_by_rank": ids_by_rank.tolist(),
    }
    target.write_text(_MANIFEST_FILE, json.dumps(manifest))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of shards into `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is binary and can be read with `numpy.frombuffer(ids, "<u4")`. Reading a corrupt block
    raises an error.
    """
    source = Folder(spark, folder)
    manifest = json.loads(source.read_text(_MANIFEST_FILE))
    if manifest["format"] != _FORMAT_VERSION:
        raise ValueError(f"{source.path} has the unknown format {manifest['format']}.")
    n_partitions = max(
        len(manifest["shard_starts"]), spark.sparkContext.defaultParallelism
    )
    blocks = _read_index(spark, source).repartitionByRange(
        n_partitions, "shard", "offset"
    )
    read_partition = partial(
        _read_blocks, WorkerCachedModel(spark, manifest), source.uri_of("shards")
    )
    return blocks.sortWithinPartitions("shard", "offset").mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def encode_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    entries = np.empty(len(lengths), _ENTRY_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["n_tokens"] = lengths
    entries["unnamed"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    header = np.array((len(lengths), len(ranks)), _HEADER_DTYPE)
    return b"".join(part.tobytes() for part in (header, entries, *vbyte.pack(ranks)))


def decode_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block into document IDs, per-document token counts and token ranks."""
    n_docs, n_tokens = np.frombuffer(block, _HEADER_DTYPE, 1).item()
    entries = np.frombuffer(block, _ENTRY_DTYPE, n_docs, _HEADER_DTYPE.itemsize)
    payload = np.frombuffer(
        block, np.uint8, offset=_HEADER_DTYPE.itemsize + entries.nbytes
    )
    ranks = vbyte.unpack(*np.split(payload, [vbyte.control_size(n_tokens)]), n_tokens)
    doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["unnamed"].copy())
    return doc_ids, entries["n_tokens"].astype(np.int64), ranks


def _read_index(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(from_arrow_type(_INDEX_TYPE)).parquet(
        folder.path_of("index")
    )


def _encode_draft_blocks(
    tokenizer: WorkerCachedModel[DocumentTokenizer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a shard into blocks encoded with block-local ranks, in the order of `counts`."""
    shard = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        for start, end in iter_slice_bounds(batch["text"]):
            ids, lengths = tokenizer.get().encode(batch["text"][start:end])
            counts = np.bincount(ids)
            ids_by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
            block = encode_block(
                batch["doc_id"][start:end],
                lengths,
                _build_rank_lookup(ids_by_rank).take(ids),
            )
            frequencies = make_list_array(
                [0, len(ids_by_rank)],
                make_struct_array(id=ids_by_rank, n=counts[ids_by_rank]),
            )
            columns = {
                "shard": [shard],
                "start": [token_offset],
                "block": [block],
                "counts": frequencies,
            }
            yield pa.record_batch(columns)
            token_offset += len(ids)


def _write_shards(
    ids_by_rank: np.ndarray, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Re-encode draft blocks with global ranks, write them, and yield their index entries."""
    rank_lookup = _build_rank_lookup(ids_by_rank)
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path)
    drafts = (row for batch in batches for row in batch.to_struct_array())
    for shard, shard_drafts in groupby(drafts, lambda draft: draft["shard"].as_py()):
        first_draft, index = next(shard_drafts), []
        file_name = (
            f"{shard:06d}-{first_draft['start'].as_py():012d}-{uuid.uuid4().hex}.bin"
        )
        with file_system.open_output_stream(f"{path}/{file_name}") as file:
            for draft in chain([first_draft], shard_drafts):
                doc_ids, lengths, local_ranks = decode_block(draft["block"].as_py())
                ranks = rank_lookup.take(draft["counts"].values.field("id")).take(
                    local_ranks
                )
                block = encode_block(doc_ids, lengths, ranks)
                location = file_name, shard, file.tell(), len(block)
                index.append(
                    (*location, zlib.crc32(block), draft["start"].as_py(), len(ranks))
                )
                file.write(block)
        yield pa.RecordBatch.from_struct_array(pa.array(index, _INDEX_TYPE))


def _build_rank_lookup(ids_by_rank: np.ndarray) -> np.ndarray:
    """Return an array that maps each token ID to its rank."""
    ranks = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))
    return ranks


def _read_blocks(
    manifest: WorkerCachedModel[dict], uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids_by_rank = np.array(manifest.get()["ids_by_rank"], "<u4")
    file_system, path = FileSystem.from_uri(uri)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            for entry in file_entries:
                block = file.read_at(entry["size"], entry["offset"])
                if zlib.crc32(block) != entry["crc"]:
                    raise OSError(
                        f"The block at byte {entry['offset']} of {file_name} is damaged."
                    )
                doc_ids, lengths, ranks = decode_block(block)
                bounds = lengths_to_bounds(lengths)
                token_offset = (
                    manifest.get()["shard_starts"][entry["shard"]] + entry["start"]
                )
                ids = pack_binary_array(
                    bounds * ids_by_rank.itemsize, ids_by_rank.take(ranks)
                )
                columns = [
                    doc_ids,
                    token_offset + bounds[:-1],
                    lengths,
                    ids.cast(pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
