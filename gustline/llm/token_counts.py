"""Exact token counts by dynamic programming over a trie, without materializing the tokens.

Each task inserts its distinct uncached pre-tokens into a trie, computes one forward score per
shared prefix, and keeps only the token count at each terminal node. A document's count is the sum
over its pre-tokens. Tries are local to each worker, because joining every word of the corpus to a
shared trie would shuffle more data than the corpus itself.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import make_struct_array, sum_segments, unpack_binary_array
from gustline.llm.documents import (
    WorkerCachedModel,
    sliced_udf,
    sanitize_text,
    with_struct_fields,
)
from gustline.llm.memo import WordCache
from gustline.llm.piece_trie import count_tokens_per_pre_token
from gustline.llm.pieces import PieceModel


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens` using the SentencePiece model at `model_path`.

    BOS and EOS tokens are not counted, so null and empty texts have zero tokens. Each row's counts
    depend only on its text, so no shuffle is needed.
    """
    counter = WorkerCachedModel(
        docs.sparkSession, (PieceModel(model_path), WordCache())
    )
    count_udf = sliced_udf(
        partial(_count_batch_tokens, counter), "n_pre_tokens bigint, n_tokens bigint"
    )
    return with_struct_fields(docs, count_udf(sanitize_text()))


def aggregate_token_counts(token_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `count_tokens` output by `keys` (e.g. source, language) to plan a training mix."""
    return token_counts.groupBy(*keys).agg(
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )


def _count_batch_tokens(
    counter: WorkerCachedModel[tuple[PieceModel, WordCache]], texts: pa.Array
) -> pa.StructArray:
    model, cache = counter.get()
    pre_tokens, bounds = model.pre_tokens(
        [model.normalize(text) for text in texts.to_pylist()]
    )

    def compute_packed_counts(cache_misses: list[bytes]) -> list[bytes]:
        return [
            count.to_bytes(4, "little")
            for count in count_tokens_per_pre_token(model, cache_misses)
        ]

    counts = unpack_binary_array(cache.map(pre_tokens, compute_packed_counts))[1].view(
        "<u4"
    )
    return make_struct_array(
        n_pre_tokens=bounds[1:] - bounds[:-1], n_tokens=sum_segments(counts, bounds)
    )
