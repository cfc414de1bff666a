"""Per-worker cache of tokenized words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.arrays import (
    PrefixSuffixHasher,
    pack_binary_array,
    unpack_binary_array,
)


class WordCache:
    """Caches the bytes that an expensive function returns for each word, in fixed-size flat arrays.

    Words and values are interleaved in one buffer, and each hash slot points to its latest entry.
    This holds four times as many words as a dictionary of the same size. The cache is cleared when
    it is full.
    """

    def __init__(self, n_slots: int = 2**23, n_bytes: int = 80 * 2**20) -> None:
        self._n_slots, self._n_bytes = n_slots, n_bytes
        self._entry_at: np.ndarray | None = None

    def map(
        self, words: pa.Array, compute: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return the value for each word, calling `compute` on the distinct cache misses."""
        if self._entry_at is None:
            self._start_afresh()
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        bounds, data = unpack_binary_array(distinct_words)
        slots = (
            PrefixSuffixHasher(data.tobytes()).of(bounds[:-1], bounds[1:])
            % self._n_slots
        )
        entries = self._entry_at[slots]
        cached = pack_binary_array(self._bounds[: self._n_held + 1], self._data)
        miss_indices = np.flatnonzero(
            pc.not_equal(cached.take(entries), distinct_words)
        )

        missing_words = (
            distinct_words.take(miss_indices).to_numpy(zero_copy_only=False).tolist()
        )
        pairs = missing_words * 2
        pairs[0::2], pairs[1::2] = missing_words, compute(missing_words)
        new_pairs = pa.array(pairs, pa.large_binary())
        value_indices = np.arange(len(distinct_words))
        value_indices[miss_indices] = len(distinct_words) + np.arange(
            1, len(new_pairs), 2
        )
        values = pa.concat_arrays([cached.take(entries + 1), new_pairs])
        self._remember(slots[miss_indices], new_pairs)
        return values.take(value_indices[encoded.indices])

    def _start_afresh(self) -> None:
        """Reset every slot to a sentinel entry whose key is invalid UTF-8, so no word matches it."""
        self._entry_at = np.zeros(self._n_slots, np.int32)
        self._bounds = np.zeros(self._n_slots, np.int64)
        self._data = np.zeros(self._n_bytes, np.uint8)
        self._data[0], self._bounds[1:3], self._n_held = 0xFF, 1, 2

    def _remember(self, slots: np.ndarray, pairs: pa.Array) -> None:
        bounds, data = unpack_binary_array(pairs)
        start = self._n_held
        end = self._n_held + len(pairs)
        used_bytes = self._bounds[self._n_held]
        if end >= self._n_slots or used_bytes + len(data) > self._n_bytes:
            self._start_afresh()
            return
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[start : end + 1] = used_bytes + bounds
        self._n_held = end
        self._entry_at[slots] = np.arange(start, end, 2)
