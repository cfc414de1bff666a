"""Batch document tokenization using the `tokenizers` library, with a per-word cache."""

from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gustline.llm.arrays import (
    WHITESPACE,
    TextBatch,
    WordBatch,
    lengths_to_bounds,
    unpack_binary_array,
)
from gustline.llm.memo import WordCache

_LETTERS = frozenset(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,;:!?#$%&*)"'
_MAX_SUFFIX_LENGTH = 4
_ID_BYTES = 4


class DocumentTokenizer:
    """Encodes documents without special tokens and appends `end_id` to each one.

    Two fast paths are enabled if test inputs show that they preserve the tokenizer's output:

    - A tokenizer that splits on whitespace and discards it encodes words independently of context,
      so results are cached per word. Other tokenizers are given the full text.
    - Normalization and pre-tokenization dominate the library's runtime. For a word of Latin-1
      letters with optional trailing punctuation, they reduce to a per-character mapping, so the
      word is translated and passed directly to the underlying model.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._library = Tokenizer.from_file(str(path))
        self._library.no_truncation()
        self._library.no_padding()
        self._end_id = end_id
        self._added = list(map(str, self._library.get_added_tokens_decoder().values()))
        self._memo = WordCache() if self._drops_white_space() else None
        self._ending_ids: dict[str, list[int]] = {}
        self._spelling = {
            ord(letter): self._as_model_input(letter) for letter in _LETTERS
        }
        if not self._respelling_is_enough():
            self._spelling = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        if self._memo:
            words = WordBatch(TextBatch(texts))
            word_bounds, data = unpack_binary_array(
                self._memo.map(words.take(), self._packed_ids)
            )
            ids = data.view(np.uint32)
            bounds = word_bounds[words.bounds] // _ID_BYTES
        else:
            ids_per_text = [
                np.array(self._ids(text), np.uint32) for text in texts.to_pylist()
            ]
            ids = np.concatenate(ids_per_text)
            bounds = lengths_to_bounds([len(token_ids) for token_ids in ids_per_text])
        return np.insert(ids, bounds[1:], self._end_id), np.diff(bounds) + 1

    def _ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        return [array("I", self._word_ids(word.decode())).tobytes() for word in words]

    def _word_ids(self, word: str) -> list[int]:
        stem = word.rstrip(_PUNCTUATION)
        suffix = word[len(stem) :]
        if not (
            self._spelling
            and len(suffix) <= _MAX_SUFFIX_LENGTH
            and _LETTERS.issuperset(stem)
        ):
            return self._ids(word)
        if suffix not in self._ending_ids:
            self._ending_ids[suffix] = self._ids(suffix)
        tokens = self._library.model.tokenize(stem.translate(self._spelling))
        return [token.id for token in tokens] + self._ending_ids[suffix]

    def _as_model_input(self, text: str) -> str:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _drops_white_space(self) -> bool:
        words = ["It's", "12", "...", "a", "nd", "é!"]
        expected_ids = [token_id for word in words for token_id in self._ids(word)]
        return all(
            self._ids(space + space.join(words) + 2 * space) == expected_ids
            and space not in "".join(self._added)
            for space in WHITESPACE.decode()
        )

    def _respelling_is_enough(self) -> bool:
        samples = [f"{part}in{part}" for part in (*_LETTERS, *self._added)]
        samples += [
            f"It{first}{second}"
            for first in _PUNCTUATION
            for second in ("", *_PUNCTUATION)
        ]
        return all(
            self._word_ids(word) == self._ids(word) for word in (*samples, *self._added)
        )
