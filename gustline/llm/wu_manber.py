"""Wu-Manber multi-pattern search for equal-length word sequences, with words as the alphabet.

A cursor points to the last word of a candidate match and reads only the block of words ending
there. The shift table gives how far it can advance without missing a match: nearly a full pattern
length, unless the block occurs in a pattern. A zero shift means that some patterns end with the
block. That bucket is filtered by prefix hash, and the remaining candidates are compared to the text.

The search is vectorized with one cursor per stripe of the batch, so each step is one NumPy call.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.arrays import PrefixSuffixHasher, TextBatch, WordBatch, concat_ranges

_BLOCK_WORDS = 3
_STRIPE_WORDS = 128
_SLOTS_PER_PATTERN = 64
_MAX_SLOT_BITS = 25


class WuManber:
    """Matcher for `patterns`, each consisting of `width` words separated by single spaces."""

    def __init__(self, patterns: pa.Array, width: int) -> None:
        self.patterns = patterns
        self.width = width
        self._block = min(_BLOCK_WORDS, width)
        words = WordBatch(TextBatch(patterns))
        self._words = words.take()
        slot_bits = min(
            (_SLOTS_PER_PATTERN * len(patterns)).bit_length(), _MAX_SLOT_BITS
        )
        self._slot_shift = np.uint64(64 - slot_bits)

        end_positions = words.bounds[1:] - 1
        max_shift = min(width - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(2**slot_bits, max_shift, np.uint8)
        hashes = _WordHashes(words)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(hashes, end_positions - shift)] = shift
        keys = self._bucket_keys(hashes, end_positions)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def search(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word position and pattern index of every match within a single text."""
        hashes = _WordHashes(words)
        end_positions = self._stops(hashes, len(words))
        end_positions = end_positions[
            words.text_of(end_positions)
            == words.text_of(end_positions - self.width + 1)
        ]
        keys = self._bucket_keys(hashes, end_positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        starts = np.repeat(end_positions - self.width + 1, bucket_sizes)
        pattern_ids = self._by_bucket[concat_ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.width):
            expected = self._words.take(pattern_ids * self.width + offset)
            is_match = pc.equal(words.take(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _stops(self, hashes: "_WordHashes", n_words: int) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift is zero."""
        cursors = np.arange(self.width - 1, n_words, _STRIPE_WORDS)
        limits = np.minimum(cursors + _STRIPE_WORDS, n_words)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _slots(self, hashes: "_WordHashes", end_positions: np.ndarray) -> np.ndarray:
        return hashes.of(end_positions, range(self._block)) >> self._slot_shift

    def _bucket_keys(
        self, hashes: "_WordHashes", end_positions: np.ndarray
    ) -> np.ndarray:
        """Pack the last block's slot into the high bits and the prefix hash into the low bits."""
        prefix_hash = hashes.of(end_positions, range(self._block, self.width))
        return (
            self._slots(hashes, end_positions) << self._slot_shift
            | prefix_hash >> 64 - self._slot_shift
        )


class _WordHashes:
    """Computes word hashes on demand."""

    def __init__(self, words: WordBatch) -> None:
        self._words = words
        self._hashes = PrefixSuffixHasher(words.texts.data)

    def of(
        self, end_positions: np.ndarray, offsets_from_end: Sequence[int]
    ) -> np.ndarray:
        hashes = np.zeros(len(end_positions), np.uint64)
        for offset in offsets_from_end:
            starts = self._words.starts[end_positions - offset]
            ends = self._words.ends[end_positions - offset]
            hashes = self._hashes.of(starts, ends, hashes)
        return hashes
