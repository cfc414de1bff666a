"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. Each bit of the code splits the languages into two groups and has its
own linear classifier over hashed byte n-grams. A text is assigned the codeword that minimizes the
loss against the classifiers' margins, with each bit weighted by its reliability for that language
(loss-weighted decoding: Escalera, Pujol and Radeva, 2010). Codewords differ in many bits, so
decoding tolerates a few classifier errors.
"""

import string
from collections.abc import Iterator
from functools import partial
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import TextBatch, make_struct_array
from gustline.llm.documents import (
    WorkerCachedModel,
    iter_slice_bounds,
    sliced_udf,
    sanitize_text,
    with_struct_fields,
)
from gustline.session import materialize_as_parquet

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 16
_CHUNK_BYTES = 2**18
_SMOOTHING = 0.01
_MAX_EXHAUSTIVE_LANGUAGES = 6
_N_RANDOM_CODES = 200
_MAX_MARGIN = 2.0
_SHARPNESS = 4.0

# An odd multiplier with well-mixed bits.
_MIX = np.uint32(0x9E3779B1)

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    value if value >= 0x80 or chr(value) in string.ascii_letters else _SPACE
    for value in range(256)
)


class LanguageModel(NamedTuple):
    """ECOC model. `code` and `reliability` have a row per language, `weights` per n-gram bucket."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, docs_per_language: int = 5_000, max_languages: int = 256
) -> LanguageModel:
    """Train on `text` and `lang`, using up to about `docs_per_language` distinct texts per language.

    Sampling is hash-based, so duplicates and partitioning do not affect the model. Rows with a null
    language or no letters are excluded. Executors count the n-grams and evaluate the classifiers;
    the data collected to the driver is bounded by the numbers of languages, buckets and bits.
    """
    valid_docs = labelled_docs.select("lang", sanitize_text().alias("text"))
    valid_docs = valid_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    text_counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts_by_lang = dict(text_counts.orderBy("lang").take(max_languages + 1))
    if len(counts_by_lang) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    languages = list(counts_by_lang)
    code = build_codewords(len(counts_by_lang))
    if len(languages) < 2:
        return LanguageModel(
            languages, code, np.zeros((2**_BUCKET_BITS, 0), np.float32), code
        )

    fractions = F.lit(
        [docs_per_language / n_texts for n_texts in counts_by_lang.values()]
    )
    scaled_hash = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52
    label = F.array_position(F.lit(languages), F.col("lang")) - 1
    sampled_docs = valid_docs.filter(scaled_hash < F.get(fractions, label)).select(
        label.alias("label"), "text"
    )
    sample = materialize_as_parquet(sampled_docs.distinct())
    weights = _fit_bit_weights(code, _count_ngrams(sample, len(languages)))
    return LanguageModel(
        languages, code, weights, _estimate_bit_reliability(sample, code, weights)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Predict the language from `text` only, adding `lang_pred`, `score`, `runner_up`, `ambiguous`.

    Scores range from 0 to 1 and sum to 1 across languages. A text is ambiguous if the top two differ
    by less than `min_lead`, as with mixed or unknown languages. Ties are broken by language name.
    Null texts, texts without letters, and all texts if the model is empty are labelled `und` and
    marked ambiguous, with a score of 0.
    """
    predict = partial(_predict, WorkerCachedModel(docs.sparkSession, model), min_lead)
    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return with_struct_fields(docs, sliced_udf(predict, schema)(sanitize_text()))


def build_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of +1 and -1 values per language.

    Uses an exhaustive code for a small number of languages. Otherwise, generates random codes and
    selects the one with the largest minimum Hamming distance between codewords.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.resize([1.0, -1.0], n_languages)[:, None].repeat(
        ceil(10 * log2(n_languages)), 1
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(_N_RANDOM_CODES))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def decode_margins(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Convert each row of bit margins to language scores, using a softmax over negated losses."""
    clipped = np.clip(margins, -_MAX_MARGIN, _MAX_MARGIN)
    positive_weights, negative_weights = (
        model.reliability * (model.code == sign) for sign in (1, -1)
    )
    losses = (
        np.exp(-clipped) @ positive_weights.T + np.exp(clipped) @ negative_weights.T
    )
    raw_scores = np.exp(-_SHARPNESS * losses)
    return raw_scores / raw_scores.sum(axis=1, keepdims=True)


def _count_ngrams(sample: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_languages << _BUCKET_BITS, np.int64)
        for batch in batches:
            for start, end in iter_slice_bounds(batch["text"]):
                labels = batch["label"][start:end].to_numpy()
                for text_indices, sizes, buckets in _iter_ngram_chunks(
                    batch["text"][start:end]
                ):
                    np.add.at(
                        counts,
                        np.repeat(labels[text_indices], sizes) << _BUCKET_BITS
                        | buckets,
                        1,
                    )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        sample.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_languages << _BUCKET_BITS)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(n_languages, -1)


def _fit_bit_weights(code: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a linear classifier per bit, mapping each language's n-gram frequencies to its code value.

    Uses the solution with minimum variance over the pooled n-grams of all languages, so that even
    a short text has a margin near the target value.
    """
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    freq_ratios = freqs / (freqs.mean(axis=0) + _SMOOTHING / freqs.shape[1])
    coefficients = np.linalg.lstsq(freqs @ freq_ratios.T, code, rcond=None)[0]
    return (freq_ratios.T @ coefficients).astype(np.float32)


def _estimate_bit_reliability(
    sample: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit's accuracy per language, normalized to sum to 1 for each language."""
    cached_weights = WorkerCachedModel(sample.sparkSession, weights)

    def predict_bits(texts: pa.Array) -> pa.Array:
        return pa.array((_compute_margins(cached_weights.get(), texts) > 0).tolist())

    predictions = sample.select(
        "label", F.posexplode(sliced_udf(predict_bits, "array<boolean>")("text"))
    )
    positive_rate = (F.count_if("col") + 1) / (F.count("*") + 2)
    accuracy = np.full(code.shape, 0.5)
    for label, bit, rate in (
        predictions.groupBy("label", "pos").agg(positive_rate).collect()
    ):
        accuracy[label, bit] = rate if code[label, bit] > 0 else 1 - rate
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def _predict(
    shipped: WorkerCachedModel[LanguageModel], min_lead: float, texts: pa.Array
) -> pa.StructArray:
    model = shipped.get()
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    scores = (
        decode_margins(model, _compute_margins(model.weights, texts))
        * has_letter[:, None]
    )
    # The two fallback labels rank first and second when no language scores above zero.
    labels = pa.array([UNDETERMINED, None, *model.languages], pa.string())
    scores = np.pad(scores, [(0, 0), (2, 0)])
    ranking = np.argsort(-scores, axis=1, kind="stable")[:, :2]
    best_score, second_score = np.take_along_axis(scores, ranking, axis=1).T
    return make_struct_array(
        lang_pred=labels.take(ranking[:, 0]),
        score=best_score,
        runner_up=labels.take(pa.array(ranking[:, 1], mask=second_score == 0)),
        ambiguous=(best_score - second_score < min_lead) | (best_score == 0),
    )


def _compute_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute each text's margin for each bit as the mean weight of its n-grams."""
    totals = np.zeros((len(texts), weights.shape[1]))
    n_ngrams = np.zeros(len(texts))
    for text_indices, sizes, buckets in _iter_ngram_chunks(texts):
        totals[text_indices] += np.add.reduceat(
            weights.take(buckets, axis=0), np.cumsum(sizes) - sizes
        )
        n_ngrams[text_indices] += sizes
    return totals / np.maximum(n_ngrams, 1)[:, None]


def _iter_ngram_chunks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text indices, n-gram counts per text, and hash buckets, in chunks of bounded size.

    Texts are lowercased, and ASCII characters other than letters become spaces. An n-gram ends at
    each letter and at the first space after it.
    """
    padding = " " * max(_NGRAM_ORDERS)
    batch = TextBatch(pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, padding))
    data = batch.data.translate(_LETTERS_ONLY)
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    for start in range(0, len(four_grams), _CHUNK_BYTES):
        ngrams = four_grams[start : start + _CHUNK_BYTES].copy()
        positions = np.flatnonzero(ngrams >> 16 != _SPACE * 0x0101)
        sizes = np.diff(np.searchsorted(positions, batch.bounds - start - 3))
        text_indices = np.flatnonzero(sizes)
        ngrams = ngrams[positions]
        for order in _NGRAM_ORDERS:
            hashes = ((ngrams >> 8 * (4 - order)) + np.uint32(order)) * _MIX
            yield text_indices, sizes[text_indices], hashes >> 32 - _BUCKET_BITS
