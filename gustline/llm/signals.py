"""Lazily computed text statistics used by the quality rules."""

import string
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.arrays import (
    WHITESPACE,
    TextBatch,
    WordBatch,
    build_coverage_mask,
    sum_segments,
)

_SYMBOLS = b"#*$%&|<>"
_PHRASE_WORDS = 5

# Each UTF-8 encoded code point has exactly one byte outside the continuation range 0x80 to 0xBF.
_ASCII_BYTES = bytes(range(0x80))
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))


class Signals:
    """Cached quality signals for a batch of texts. `signals[name]` returns one count per text.

    Words are split on ASCII whitespace, and lines on `\\n`.

    - `n_words`: words. `word_chars`: code points within words.
    - `n_symbols`: characters in `#*$%&|<>`.
    - `n_letters`: ASCII letters and all non-ASCII characters. `n_capitals`: A to Z.
    - `n_lines`: non-blank lines. `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text.
    - `n_echoes`: words identical to the previous word.
    """

    def __init__(
        self, array: pa.Array, cache: dict[str, np.ndarray] | None = None
    ) -> None:
        self._array = array
        self._known = cache or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = np.asarray(SIGNALS[name](self), np.int64)
        return self._known[name]

    def only(self, mask: np.ndarray) -> "Signals":
        """Filter the batch by a boolean mask, preserving cached signals."""
        if mask.all():
            return self
        cache = {name: values[mask] for name, values in self._known.items()}
        return Signals(self._array.filter(mask), cache)

    @cached_property
    def texts(self) -> TextBatch:
        return TextBatch(self._array)

    @cached_property
    def words(self) -> WordBatch:
        return WordBatch(self.texts)

    @cached_property
    def lines(self) -> list[list[bytes]]:
        raw_texts = self._array.cast(pa.large_binary()).to_pylist()
        return [
            list(filter(bytes.strip, (text or b"").split(b"\n"))) for text in raw_texts
        ]


def _count_repeated_words(signals: Signals) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are extended one word at a time, pruning those that are unique within their text.
    """
    words = signals.words
    word_ids = words.take().dictionary_encode().indices.to_numpy()
    starts = words.window_starts(_PHRASE_WORDS)
    ngram_ids = np.repeat(np.arange(len(words.counts)), words.counts)[starts]
    for offset in range(_PHRASE_WORDS):
        extended_keys = ngram_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        ngram_ids = pa.array(extended_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return sum_segments(
        build_coverage_mask(len(words), starts, starts + _PHRASE_WORDS), words.bounds
    )


def _count_repetitions(signals: Signals) -> np.ndarray:
    words = signals.words
    starts = words.window_starts(2)
    is_repeat = pc.equal(words.take(starts), words.take(starts + 1)).to_numpy(
        zero_copy_only=False
    )
    return np.diff(np.searchsorted(starts[is_repeat], words.bounds))


def _make_char_counter(byte_values: bytes) -> Callable[[Signals], np.ndarray]:
    return lambda signals: signals.texts.count(byte_values)


SIGNALS: dict[str, Callable[[Signals], np.ndarray | list[int]]] = {
    "n_words": lambda signals: signals.words.counts,
    "word_chars": _make_char_counter(
        _ASCII_BYTES.translate(None, WHITESPACE) + _UTF8_LEAD_BYTES
    ),
    "n_symbols": _make_char_counter(_SYMBOLS),
    "n_letters": _make_char_counter(string.ascii_letters.encode() + _UTF8_LEAD_BYTES),
    "n_capitals": _make_char_counter(string.ascii_uppercase.encode()),
    "n_lines": lambda signals: [len(lines) for lines in signals.lines],
    "n_dup_lines": lambda signals: [
        len(lines) - len(set(lines)) for lines in signals.lines
    ],
    "n_repeat_words": _count_repeated_words,
    "n_echoes": _count_repetitions,
}
