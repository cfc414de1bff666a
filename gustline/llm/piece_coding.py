"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A large document is split into fixed-size chunks, regardless of whitespace. Tasks compute a small
transfer matrix per chunk, one scan per document multiplies the matrices to determine the state at
each boundary, and tasks then backtrace each chunk independently. A small document is a single chunk
with known states, so it is encoded without a shuffle.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import piece_chunks
from gustline.llm.arrays import (
    lengths_to_bounds,
    make_list_array,
    pack_binary_array,
    make_struct_array,
    unpack_binary_array,
)
from gustline.llm.documents import (
    DOC_KEY,
    WorkerCachedModel,
    sliced_udf,
    text_hash,
    sanitize_text,
    with_struct_fields,
)
from gustline.llm.memo import WordCache
from gustline.llm.piece_chunks import Chunk
from gustline.llm.piece_trie import terminal_ids
from gustline.llm.pieces import PieceModel
from gustline.operators.skew import explode_range
from gustline.session import materialize_as_parquet

_CHUNK_TYPE = pa.struct({"text": pa.string(), "first": pa.int32(), "last": pa.int32()})
_ID_BYTES = 4


class PieceCodec:
    """Encodes and decodes with the SentencePiece model at `model_path`.

    Texts larger than `giant_bytes` are scanned in chunks of `chunk_chars`. Neither setting changes
    a BPE model's ids. For a unigram model, they only affect ties between segmentations with exactly
    the same score.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str,
        giant_bytes: int = 32_768,
        chunk_chars: int = 8_192,
    ) -> None:
        model = PieceModel(model_path)
        if chunk_chars < model.longest:
            raise ValueError(
                f"A chunk must hold the longest piece, of {model.longest} characters."
            )
        # All steps share one broadcast, since a worker evicts those its current step doesn't use.
        self._steps = WorkerCachedModel(spark, _BatchCodec(model, chunk_chars))
        self._giant_bytes = giant_bytes

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash` and the token `ids` of every row, without BOS or EOS tokens.

        Null and empty texts produce no tokens. Null and duplicate document ids are allowed.
        """
        small_docs, large_docs = self._by_size(docs)
        ids = self._step(_BatchCodec.whole, "array<int>", "text")
        return small_docs.select(*DOC_KEY, ids.alias("ids")).unionByName(
            self._encode_giants(large_docs)
        )

    def decode(self, encoded_docs: DataFrame) -> DataFrame:
        """Decode `ids` into a `text` column: the original text after the model's normalization.

        As in SentencePiece, U+2581 decodes to a space. Null ids produce an empty text, control
        tokens are skipped, and invalid UTF-8 bytes become U+FFFD. An unknown id raises an error.
        """
        return encoded_docs.withColumn(
            "text", self._step(_BatchCodec.spell, "string", "ids")
        )

    def encode_and_verify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `ids` and `round_trip` (whether the ids decode to the text)."""
        small_docs, large_docs = self._by_size(docs)
        # Use one UDF: two in a task would each need a Python worker with its own copy of the model.
        ids_and_text = self._step(
            _BatchCodec.whole_and_spelt, "ids array<int>, text string", "text"
        )
        decoded = with_struct_fields(small_docs, ids_and_text).unionByName(
            self.decode(self._encode_giants(large_docs))
        )
        return decoded.select(
            "doc_id",
            F.size("ids").cast("bigint").alias("n_tokens"),
            "ids",
            (F.col("text_hash") == text_hash()).alias("round_trip"),
        )

    def _by_size(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the keys and texts of the small (single-chunk) and large documents separately."""
        keyed_texts = docs.select("doc_id", text_hash(), sanitize_text().alias("text"))
        is_large = F.octet_length("text") > self._giant_bytes
        return keyed_texts.filter(~is_large), keyed_texts.filter(is_large)

    def _encode_giants(self, large_docs: DataFrame) -> DataFrame:
        """Encode large documents in chunks. Duplicate rows are scanned once, then replicated."""
        chunk_key = [*DOC_KEY, "part"]
        chunk_array = self._step(
            _BatchCodec.split, "array<struct<text string, first int, last int>>", "text"
        )
        grouped_chunks = large_docs.select(
            *DOC_KEY, F.posexplode(chunk_array).alias("part", "chunk")
        ).groupBy(*chunk_key)
        chunks = grouped_chunks.agg(
            F.first("chunk").alias("chunk"), F.count("*").alias("n_rows")
        )
        chunks = materialize_as_parquet(chunks.select(*chunk_key, "n_rows", "chunk.*"))

        matrix = self._step(
            _BatchCodec.matrices, "array<array<double>>", *Chunk._fields
        )
        matrices = (
            chunks.withColumn("matrix", matrix)
            .groupBy(*DOC_KEY)
            .agg(_collect_in_chunk_order("matrix"))
        )
        state_pairs = self._step(_BatchCodec.scan, "array<array<int>>", "matrix")
        states = matrices.select(
            *DOC_KEY, F.posexplode(state_pairs).alias("part", "states")
        )

        join_condition = [
            F.col(name).eqNullSafe(F.col(f"its_{name}")) for name in chunk_key
        ]
        chunks_with_states = chunks.join(
            states.toDF(*(f"its_{name}" for name in states.columns)), join_condition
        )
        token_ids = self._step(
            _BatchCodec.trace, "array<int>", *Chunk._fields, "its_states"
        )
        encoded_docs = (
            chunks_with_states.withColumn("ids", token_ids)
            .groupBy(*DOC_KEY, "n_rows")
            .agg(_collect_in_chunk_order("ids"))
        )
        replicated_docs = explode_range(
            encoded_docs, "copy", F.lit(1), F.col("n_rows"), 1, may_be_long=False
        )
        return replicated_docs.select(*DOC_KEY, F.flatten("ids").alias("ids"))

    def _step(
        self, method: Callable[..., pa.Array], return_type: str, *columns: str
    ) -> Column:
        cached_codec = self._steps
        return sliced_udf(
            lambda *arrays: method(cached_codec.get(), *arrays), return_type
        )(*columns)


class _BatchCodec:
    """Implements each encoding and decoding step on a batch of rows."""

    def __init__(self, model: PieceModel, chunk_chars: int) -> None:
        self._model = model
        self._chunk_chars = chunk_chars
        self._memo = WordCache()
        bytes_by_id = {
            token_id: piece.encode() for piece, token_id in model.ids.items()
        }
        bytes_by_id |= {
            token_id: bytes([value]) for value, token_id in enumerate(model.byte_ids)
        }
        decode_table = [
            bytes_by_id.get(token_id, b"") for token_id in range(model.size)
        ]
        self._spellings = pa.array(decode_table, pa.large_binary())

    def whole(self, texts: pa.Array) -> pa.ListArray:
        return self._ids([self._model.normalize(text) for text in texts.to_pylist()])

    def whole_and_spelt(self, texts: pa.Array) -> pa.StructArray:
        ids = self.whole(texts)
        return make_struct_array(ids=ids, text=self.spell(ids))

    def split(self, texts: pa.Array) -> pa.ListArray:
        split_text = partial(piece_chunks.split, self._model, size=self._chunk_chars)
        chunks = [
            list(split_text(self._model.normalize(text))) for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(_CHUNK_TYPE))

    def matrices(self, *fields: pa.Array) -> pa.ListArray:
        transfer_matrices = [
            piece_chunks.compute_transfer_matrix(self._model, chunk)
            for chunk in _chunks_from_arrow(fields)
        ]
        return pa.array(transfer_matrices, pa.list_(pa.list_(pa.float64())))

    def scan(self, matrices: pa.ListArray) -> pa.ListArray:
        """Return the entry and exit state of every chunk in each document."""
        paths = (
            piece_chunks.find_best_states([*map(np.array, doc_matrices)])
            for doc_matrices in matrices.to_pylist()
        )
        return pa.array(
            [list(pairwise(path)) for path in paths], pa.list_(pa.list_(pa.int32()))
        )

    def trace(self, *fields: pa.Array) -> pa.ListArray:
        chunks_with_states = zip(
            _chunks_from_arrow(fields[:-1]), fields[-1].to_pylist(), strict=True
        )
        segmentations = [
            piece_chunks.backtrace_chunk(self._model, chunk, *states)
            for chunk, states in chunks_with_states
        ]
        middle_ids = self._ids([middle for _, middle, _ in segmentations]).to_numpy(
            zero_copy_only=False
        )
        pieces_to_ids = self._model.ids_of
        ids = [
            np.concatenate(
                [pieces_to_ids(leading), middle, pieces_to_ids(trailing)]
            ).astype(np.int32)
            for (leading, _, trailing), middle in zip(
                segmentations, middle_ids, strict=True
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def spell(self, ids: pa.ListArray) -> pa.Array:
        bounds, data = unpack_binary_array(self._spellings.take(ids.flatten()))
        n_ids = ids.value_lengths().fill_null(0).to_numpy()
        raw_texts = pack_binary_array(bounds[lengths_to_bounds(n_ids)], data)
        prefix = " " * self._model.adds_space
        texts = [
            text.decode(errors="replace").removeprefix(prefix)
            for text in raw_texts.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _ids(self, normalized_texts: Sequence[str]) -> pa.ListArray:
        pre_tokens, text_bounds = self._model.pre_tokens(normalized_texts)
        bounds, data = unpack_binary_array(
            self._memo.map(pre_tokens, partial(terminal_ids, self._model))
        )
        return make_list_array(bounds[text_bounds] // _ID_BYTES, data.view(np.int32))


def _chunks_from_arrow(fields: Sequence[pa.Array]) -> list[Chunk]:
    return list(map(Chunk, *(field.to_pylist() for field in fields)))


def _collect_in_chunk_order(col_name: str) -> Column:
    """Collect a column's values for a document into an array ordered by chunk index."""
    return F.sort_array(F.collect_list(F.struct("part", col_name)))[col_name].alias(
        col_name
    )
