"""Viterbi segmentation over a SentencePiece vocabulary lattice.

The forward score of a prefix is the maximum sum of piece scores over its segmentations. This fully
defines a unigram model. A BPE model is defined by merges instead, but its segmentation is the only
one in which every pair of adjacent pieces, encoded in isolation, yields those same two pieces.
Disallowing all other adjacent pairs therefore lets the same recurrence produce the exact BPE ids.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from gustline.llm.arrays import lengths_to_bounds, pack_binary_array

# Lattice state for the best segmentation of a prefix: (forward score, last piece, token count).
Cell = tuple[float, str, int]

# Sentinel id for an out-of-vocabulary character or a missing piece.
UNKNOWN_ID = -1

# Matches a space that follows a word. No piece crosses this boundary.
WORD_END_PATTERN = re.compile(r"(?<=[^ ]) ")

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_PAIR_SLOTS = 3_000_017


class PieceModel:
    """A unigram or BPE model with byte fallback. Pieces and texts use plain spaces, not `▁`.

    User-defined symbols are treated as ordinary pieces.
    """

    def __init__(self, model_path: str) -> None:
        self._library = sp = SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        special_checks = sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte
        self.ids = {
            sp.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in range(len(sp))
            if not any(check(token_id) for check in special_checks)
        }
        self.byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(sp.is_byte, self.byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it can't spell every text."
            )
        if any(map(WORD_END_PATTERN.search, self.ids)):
            raise ValueError(f"{model_path} has pieces that span several words.")

        self.size = len(sp)
        self.longest = max(map(len, self.ids))
        self.adds_space = self.normalize("a").startswith(" ")
        self._scores = {
            piece: sp.get_score(token_id) for piece, token_id in self.ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        scores = map(sp.get_score, range(self.size))
        self.scores_by_id = np.array([*scores, self._unknown_score])
        # BPE scores are integer merge ranks, whereas unigram scores are log probabilities.
        self.merges = all(score.is_integer() for score in self._scores.values())
        self._pieces_by_id = {token_id: piece for piece, token_id in self.ids.items()}
        self._endings = {
            piece[start:] for piece in self.ids for start in range(len(piece))
        }
        self._ending_links, self._ending_pieces = _build_suffix_trie(self.ids)
        self._always_apart = _find_splittable_byte_pairs(self.ids)

    def normalize(self, text: str) -> str:
        return self._library.normalize(text).replace(_SPACE_MARK, " ")

    def pre_tokens(
        self, normalized_texts: Sequence[str]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 pre-tokens of all texts and each text's offsets into that array.

        Texts are split at every character boundary whose adjacent byte pair occurs in no piece.
        """
        encoded = [text.encode() for text in normalized_texts]
        text_bounds = lengths_to_bounds([len(text) for text in encoded])
        data = b"".join(encoded)
        byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._always_apart.take(byte_pairs)
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        return pack_binary_array(bounds, data), np.searchsorted(bounds, text_bounds)

    def ids_of(self, pieces: Sequence[str]) -> list[int]:
        """Convert pieces to token ids, using byte fallback for out-of-vocabulary characters."""
        ids = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
        return ids

    def longer_endings(
        self, suffix_ids: np.ndarray, first_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance in the suffix trie by prepending a byte to each suffix. Id 0 is the empty suffix.

        Returns the new suffix ids (-1 if no piece has that suffix) and the matching piece ids.
        """
        extended_ids = self._ending_links.get_indexer(suffix_ids << 8 | first_bytes)
        return extended_ids, self._ending_pieces[extended_ids]

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each right id may follow its left id in a BPE segmentation."""
        pair_keys = _encode_pair_key(left_ids, right_ids)
        cached = self._known_pairs[pair_keys % _PAIR_SLOTS]
        is_valid = cached >= 0
        cache_misses = np.flatnonzero(np.abs(cached) != pair_keys)
        is_valid[cache_misses] = list(
            map(self._stay_apart, pair_keys[cache_misses].tolist())
        )
        return is_valid

    def step(self, cell: Cell | None, piece: str) -> Cell | None:
        """Extend a segmentation with `piece` and return the new cell, or None if it is invalid."""
        if cell is None:
            return None
        score, last_piece, n_tokens = cell
        if piece not in self.ids:
            return score + self._unknown_score, piece, n_tokens + len(piece.encode())
        pair_key = _encode_pair_key(
            self.ids.get(last_piece, UNKNOWN_ID), self.ids[piece]
        )
        if self.merges and not self._stay_apart(pair_key):
            return None
        return score + self._scores[piece], piece, n_tokens + 1

    def forward(
        self, text: str, after: str = "", for_backtrace: bool = True
    ) -> list[Cell | None]:
        """Run the Viterbi forward pass and return one cell per prefix of `text`.

        `after` is the preceding piece. Unless `for_backtrace` is set, cells are discarded once no
        later cell depends on them.
        """
        cells = [(0.0, after, 0)]
        for end in range(1, len(text) + 1):
            best = None
            for start in range(end - 1, -1, -1):
                piece = text[start:end]
                if piece in self.ids or start == end - 1:
                    cell = self.step(cells[start], piece)
                    if cell and (best is None or cell[0] >= best[0]):
                        best = cell
                elif piece not in self._endings:
                    break
            cells.append(best)
            if not for_backtrace and end >= self.longest:
                cells[end - self.longest] = None
        return cells

    def _stay_apart(self, key: int) -> bool:
        """Return whether BPE-encoding a concatenated pair of pieces yields the same two pieces."""
        slot = key % _PAIR_SLOTS
        if abs(self._known_pairs.item(slot)) != key:
            expected = [
                self._pieces_by_id[code - 1] for code in divmod(key, 2**31) if code
            ]
            self._known_pairs[slot] = (
                key if self._merged("".join(expected)) == expected else -key
            )
        return self._known_pairs.item(slot) >= 0

    @cached_property
    def _known_pairs(self) -> np.ndarray:
        """Direct-mapped cache of the last pair key checked per slot, negated for invalid pairs.

        Zero is the key for two unknown characters, which are always a valid pair.
        """
        return np.zeros(_PAIR_SLOTS, np.int64)

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            if best_score == -inf:
                return symbols
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def backtrace(cells: Sequence[Cell | None]) -> list[str]:
    """Return the pieces of the best segmentation ending at the last cell."""
    pieces, end = [], len(cells) - 1
    while end:
        pieces.append(cells[end][1])
        end -= len(pieces[-1])
    return pieces[::-1]


def _find_splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a flat [second, first] mask of byte pairs never found within a piece or character."""
    is_splittable = np.ones((256, 256), bool)
    is_splittable[0x80:0xC0] = False
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        is_splittable[second, first] = False
    return is_splittable.ravel()


def _encode_pair_key(
    left: int | np.ndarray, right: int | np.ndarray
) -> int | np.ndarray:
    return (left + 1) * 2**31 + right + 1


def _build_suffix_trie(vocab: Mapping[str, int]) -> tuple[pd.Index, np.ndarray]:
    """Return each suffix node's edge key (`parent node << 8 | first byte`) and its piece id."""
    node_ids = {np.iinfo(np.int64).max: 0}
    terminal_nodes = {}
    for piece, token_id in vocab.items():
        node = 0
        for byte in reversed(piece.encode()):
            node = node_ids.setdefault(node << 8 | byte, len(node_ids))
        terminal_nodes[node] = token_id
    piece_ids = np.full(len(node_ids) + 1, UNKNOWN_ID)
    piece_ids[list(terminal_nodes)] = list(terminal_nodes.values())
    return pd.Index(list(node_ids)), piece_ids
