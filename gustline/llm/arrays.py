"""Flat NumPy representations of texts, words and lists for vectorized processing within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"


class TextBatch:
    """Newline-terminated texts in one buffer. Text `i` spans `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array) -> None:
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        self.bounds, data = unpack_binary_array(
            pc.binary_join_element_wise(filled, empty, newline)
        )
        self.data = data.tobytes()

    def mask(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_set`."""
        lookup_table = bytes(value in byte_set for value in range(256))
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `byte_set`, which must not contain a newline."""
        return np.add.reduceat(
            self.mask(byte_set), self.bounds[:-1], dtype=np.int32
        ).astype(int)


class WordBatch:
    """A `TextBatch` split into words. Text `i` contains words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: TextBatch, separators: bytes = WHITESPACE) -> None:
        self.texts = texts
        offsets = np.append(
            0, np.flatnonzero(np.diff(texts.mask(separators), prepend=True))
        )
        self._gaps_and_words = pack_binary_array(offsets, texts.data)
        self.starts = offsets[1::2]
        self.ends = offsets[2::2]
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, positions: np.ndarray | None = None) -> pa.Array:
        """Return the words at `positions`, or all words by default."""
        positions = np.arange(len(self)) if positions is None else positions
        return self._gaps_and_words.take(2 * positions + 1)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-word windows that lie within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


class PrefixSuffixHasher:
    """Fast hasher for byte ranges, based on their length and their first and last eight bytes."""

    # An odd multiplier with well-mixed bits.
    _MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, data: bytes) -> None:
        self._eight_bytes = np.ndarray(
            len(data) + 1, "<u8", data + bytes(8), strides=(1,)
        )

    def of(
        self, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray | int = 0
    ) -> np.ndarray:
        hashes = seeds
        lengths = (ends - starts).view(np.uint64)
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        for offsets in (starts, np.maximum(ends - 8, starts)):
            masked_bytes = self._eight_bytes[offsets] << unused_bits >> unused_bits
            hashes = ((hashes + lengths) ^ masked_bytes) * self._MIX
            hashes ^= hashes >> 32
        return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `starts[i]:starts[i] + lengths[i]`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment `values[bounds[i]:bounds[i + 1]]`. Segments may be empty."""
    return np.diff(lengths_to_bounds(values)[bounds])


def build_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any `starts[i]:ends[i]` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def pack_binary_array(bounds: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build an Arrow binary array of `data[bounds[i]:bounds[i + 1]]`; `bounds` are byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def unpack_binary_array(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and data of a binary array. Inverse of `pack_binary_array`."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
