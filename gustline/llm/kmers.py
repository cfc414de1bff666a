"""Word k-mer hashing, span verification and span removal for batches of texts."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from gustline.llm.arrays import (
    TextBatch,
    WordBatch,
    build_coverage_mask,
    make_list_array,
    concat_ranges,
    make_struct_array,
)

# Odd multipliers with well-mixed bits.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_LOW_32_MASK = np.uint64(2**32 - 1)


class SpanHasher:
    """Computes the polynomial hash of any word span in constant time."""

    def __init__(self, words: WordBatch) -> None:
        self._words = words
        encoded = words.take().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )
        self._hashes = word_hashes[encoded.indices.to_numpy()]
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(words), factor, np.uint64))
            for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._totals = np.append(np.uint64(0), np.cumsum(self._hashes * powers))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._totals[ends] - self._totals[starts]) * self._inverse_powers[
            starts
        ]

    def neighbours(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the words before and after each span, or zero at a text boundary."""
        bounds = self._words.bounds
        text_indices = self._words.text_of(starts)
        before = self._hashes[starts - 1] * (starts > bounds[text_indices])
        after = self._hashes.take(ends, mode="clip") * (ends < bounds[text_indices + 1])
        return before, after


def segments(k: int, texts: pa.Array) -> pa.ListArray:
    """Group each text's consecutive k-mers into runs that share a minimizer.

    A k-mer's minimizer is its window of `ceil(k / 2)` words with the smallest hash, so equal k-mers
    share one regardless of position. Each run has the minimizer hash (`anchor`), `start`,
    `n_kmers`, and a hash of all its words plus the adjacent word on each side (`shape`).
    """
    words = WordBatch(TextBatch(texts))
    hasher = SpanHasher(words)
    width = (k + 1) // 2
    positions = np.arange(max(len(words) - width + 1, 0))
    window_hashes = hasher.of(positions, positions + width)
    packed_minima = _sliding_minimum(
        window_hashes & ~_LOW_32_MASK | positions.view(np.uint64), k - width + 1
    )
    kmer_starts = words.window_starts(k)
    minimizer_starts = (packed_minima[kmer_starts] & _LOW_32_MASK).view(np.int64)

    run_offsets = np.flatnonzero(np.diff(minimizer_starts, prepend=-1))
    starts = kmer_starts[run_offsets]
    n_kmers = np.diff(run_offsets, append=len(minimizer_starts))
    ends = starts + n_kmers + k - 1
    before, after = hasher.neighbours(starts, ends)
    return _group_by_text(
        words,
        starts,
        n_kmers=n_kmers.astype(np.int32),
        anchor=window_hashes[minimizer_starts[run_offsets]].view(np.int64),
        shape=((hasher.of(starts, ends) * _MIX + before) * _MIX + after).view(np.int64),
    )


def single_kmers(k: int, texts: pa.Array, runs: pa.ListArray) -> pa.ListArray:
    """Expand `segments` runs into k-mers, hashing each `kmer` and the words `before` and `after`."""
    words = WordBatch(TextBatch(texts))
    hasher = SpanHasher(words)
    n_kmers = _get_span_field(runs, "n_kmers")
    starts = concat_ranges(_get_span_positions(words, runs), n_kmers)
    before, after = hasher.neighbours(starts, starts + k)
    return _group_by_text(
        words,
        starts,
        anchor=np.repeat(_get_span_field(runs, "anchor"), n_kmers),
        kmer=hasher.of(starts, starts + k).view(np.int64),
        before=before.view(np.int64),
        after=after.view(np.int64),
    )


def span_digests(texts: pa.Array, spans: pa.ListArray) -> pa.ListArray:
    """Return the SHA-256 digest of each word span, given by its `start` and `n_words`."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    digests = [
        list(_iter_span_digests(*pair))
        for pair in zip(raw_texts, spans.to_pylist(), strict=True)
    ]
    return pa.array(digests, pa.list_(pa.binary()))


def cut_verified(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove from each text the spans whose words match the expected `digest`.

    Returns the remaining `text`, `n_removed`, and the `removed_spans` with overlaps merged.
    """
    output_texts = texts.cast(pa.large_binary()).to_pylist()
    removed_spans = [[] for _ in output_texts]
    for row, candidates in enumerate(spans.to_pylist()):
        if candidates:
            with_digests = zip(
                candidates,
                _iter_span_digests(output_texts[row], candidates),
                strict=True,
            )
            verified = [
                span for span, digest in with_digests if digest == span["digest"]
            ]
            output_texts[row], removed_spans[row] = _remove_spans(
                texts[row : row + 1], verified
            )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return make_struct_array(
        text=pa.array(output_texts, pa.binary()).view(pa.string()),
        n_removed=np.array(
            [sum(end - start for start, end in ranges) for ranges in removed_spans],
            np.int64,
        ),
        removed_spans=pa.array(removed_spans, pa.list_(span_type)),
    )


def _remove_spans(
    text: pa.Array, spans: list[dict]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove `spans` and their trailing whitespace, returning the text and the merged spans."""
    words = WordBatch(TextBatch(text))
    starts = np.array([span["start"] for span in spans], np.int64)
    ends = starts + np.array([span["n_words"] for span in spans], np.int64)
    span_bounds = np.flatnonzero(
        np.diff(
            build_coverage_mask(len(words), starts, ends), prepend=False, append=False
        )
    )
    data = words.texts.data[:-1]
    offsets = [0, *np.append(words.starts, len(data))[span_bounds], len(data)]
    remaining_text = b"".join(
        data[start:end] for start, end in zip(offsets[0::2], offsets[1::2], strict=True)
    )
    return remaining_text, list(map(tuple, span_bounds.reshape(-1, 2).tolist()))


def _iter_span_digests(text: bytes, spans: list[dict]) -> Iterator[bytes]:
    words = text.split()
    for span in spans:
        span_words = words[span["start"] : span["start"] + span["n_words"]]
        yield hashlib.sha256(b" ".join(span_words)).digest()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _get_span_field(spans: pa.ListArray, name: str) -> np.ndarray:
    return spans.flatten().field(name).to_numpy()


def _get_span_positions(words: WordBatch, spans: pa.ListArray) -> np.ndarray:
    """Convert text-relative span starts to word positions in the batch."""
    counts = pc.list_value_length(spans).to_numpy()
    return np.repeat(words.bounds[:-1], counts) + _get_span_field(spans, "start")


def _group_by_text(
    words: WordBatch, positions: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Group rows by text and add a text-relative `start`. `positions` must be ascending."""
    starts = positions - words.bounds[words.text_of(positions)]
    rows = make_struct_array(start=starts.astype(np.int32), **fields)
    return make_list_array(np.searchsorted(positions, words.bounds), rows)
