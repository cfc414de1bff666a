"""Batched Viterbi segmentation of distinct pre-tokens, with one forward score per shared prefix."""

from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from gustline.llm.arrays import lengths_to_bounds, build_coverage_mask
from gustline.llm.pieces import UNKNOWN_ID, PieceModel, backtrace

# Each trie level costs several NumPy calls, so longer pre-tokens are segmented individually.
_MAX_DEPTH = 64


class _Edges(NamedTuple):
    """Lattice edges for pieces of one byte length, each matching a source-to-target trie path."""

    length: int
    targets: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray


class ScoredTrie:
    """An array-backed trie over the bytes of `pre_tokens`. Nodes are numbered in level order."""

    def __init__(self, model: PieceModel, pre_tokens: Sequence[bytes]) -> None:
        self._model = model
        self._data = np.frombuffer(b"".join(pre_tokens), np.uint8)
        self._bounds = lengths_to_bounds([len(pre_token) for pre_token in pre_tokens])
        self._terminals = np.zeros(len(pre_tokens), np.int64)
        levels = self._insert()
        links = np.concatenate(levels)
        self.n_nodes = len(links)

        # Backpointers: the last piece of each node's best segmentation, and that piece's start node.
        self._pieces = np.full(self.n_nodes, UNKNOWN_ID)
        self._sources, self._lengths, self._n_tokens = np.zeros(
            (3, self.n_nodes), np.int64
        )
        self._scores = np.append(0.0, np.full(self.n_nodes - 1, -np.inf))
        edges_longest_first = list(self._edges(links))[::-1]
        for level_bounds in pairwise(np.cumsum([len(level) for level in levels])):
            for length, *edge_arrays in edges_longest_first:
                start, end = np.searchsorted(edge_arrays[0], level_bounds)
                if start < end:
                    self._relax(
                        _Edges(length, *(values[start:end] for values in edge_arrays))
                    )

    def counts(self) -> np.ndarray:
        """Return each pre-token's token count, as stored at its terminal node."""
        return self._n_tokens[self._terminals]

    def ids(self) -> np.ndarray:
        """Return the concatenated ids of all pre-tokens, with byte fallback for unknown pieces."""
        ids = np.array(self._model.byte_ids, np.int32)[self._data]
        nodes, ends = self._terminals, self._bounds[1:]
        continuation_spans = [np.zeros((2, 0), np.int64)]
        while len(nodes):
            starts = ends - self._lengths[nodes]
            is_known = self._pieces[nodes] != UNKNOWN_ID
            ids[starts[is_known]] = self._pieces[nodes[is_known]]
            continuation_spans.append([starts[is_known] + 1, ends[is_known]])
            nodes = self._sources[nodes]
            nodes, ends = nodes[nodes > 0], starts[nodes > 0]
        return ids[
            ~build_coverage_mask(len(ids), *np.concatenate(continuation_spans, axis=1))
        ]

    def _insert(self) -> list[np.ndarray]:
        """Insert the pre-tokens, record their terminals, and return levels of `parent << 8 | byte`."""
        levels, n_nodes = [np.zeros(1, np.int64)], 1
        lengths = np.diff(self._bounds)
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            links = (
                self._terminals[active] << 8 | self._data[self._bounds[active] + depth]
            )
            level, node_offsets = np.unique(links, return_inverse=True)
            self._terminals[active] = n_nodes + node_offsets
            levels.append(level)
            n_nodes += len(level)
        return levels

    def _edges(self, links: np.ndarray) -> Iterator[_Edges]:
        """Yield edges by length, walking up from each node while the path is a suffix of a piece.

        A single character is always an edge.
        """
        targets = sources = np.arange(1, self.n_nodes)
        suffixes, n_chars = np.zeros((2, len(targets)), np.int64)
        for length in count(1):
            if not len(targets):
                return
            first_bytes = links[sources] & 0xFF
            sources = links[sources] >> 8
            suffixes, pieces = self._model.longer_endings(suffixes, first_bytes)
            is_char_start = first_bytes >> 6 != 0b10
            n_chars = n_chars + is_char_start
            is_edge = (pieces != UNKNOWN_ID) | is_char_start & (n_chars == 1)
            yield _Edges(length, targets[is_edge], sources[is_edge], pieces[is_edge])
            can_extend = (sources > 0) & ((suffixes > 0) | (n_chars == 0))
            targets = targets[can_extend]
            sources = sources[can_extend]
            suffixes = suffixes[can_extend]
            n_chars = n_chars[can_extend]

    def _relax(self, edges: _Edges) -> None:
        length, targets, sources, pieces = edges
        scores = self._scores[sources] + self._model.scores_by_id[pieces]
        if self._model.merges:
            # BPE allows only one segmentation, so skip nodes that already have one.
            update_mask = np.isneginf(self._scores[targets])
            update_mask[update_mask] = self._model.may_follow(
                self._pieces[sources[update_mask]], pieces[update_mask]
            )
        else:
            update_mask = scores > self._scores[targets]
        targets = targets[update_mask]
        sources = sources[update_mask]
        pieces = pieces[update_mask]
        self._scores[targets], self._pieces[targets] = scores[update_mask], pieces
        self._sources[targets], self._lengths[targets] = sources, length
        self._n_tokens[targets] = self._n_tokens[sources] + np.where(
            pieces == UNKNOWN_ID, length, 1
        )


def count_tokens_per_pre_token(
    model: PieceModel, pre_tokens: Sequence[bytes]
) -> list[int]:
    """Return the number of tokens in each pre-token."""
    trie, long_pre_tokens = _split_off_long_pre_tokens(model, pre_tokens)
    counts = trie.counts().tolist()
    for index, text in long_pre_tokens.items():
        _, _, counts[index] = model.forward(text, for_backtrace=False)[-1]
    return counts


def terminal_ids(model: PieceModel, pre_tokens: Sequence[bytes]) -> list[bytes]:
    """Return the token ids of each pre-token, packed as 32-bit integers."""
    trie, long_pre_tokens = _split_off_long_pre_tokens(model, pre_tokens)
    ids = trie.ids()
    data = ids.tobytes()
    bounds = lengths_to_bounds(trie.counts()) * ids.itemsize
    packed = [data[start:end] for start, end in pairwise(bounds.tolist())]
    for index, text in long_pre_tokens.items():
        packed[index] = np.array(
            model.ids_of(backtrace(model.forward(text))), np.int32
        ).tobytes()
    return packed


def _split_off_long_pre_tokens(
    model: PieceModel, pre_tokens: Sequence[bytes]
) -> tuple[ScoredTrie, dict]:
    """Return a trie with empty placeholders for long pre-tokens, and their texts keyed by index."""
    long_pre_tokens = {
        index: word.decode()
        for index, word in enumerate(pre_tokens)
        if len(word) > _MAX_DEPTH
    }
    return (
        ScoredTrie(
            model, [b"" if len(word) > _MAX_DEPTH else word for word in pre_tokens]
        ),
        long_pre_tokens,
    )
