"""Chunk and transfer matrix operations for a max-plus scan over a text's segmentation lattice.

The *state* at a chunk boundary is the piece containing the preceding character. There are few such
pieces, and both adjacent chunks can enumerate them from an overlap as wide as the longest piece. A
chunk's transfer matrix holds the best score from each entry state to each exit state. Matrices are
multiplied in the max-plus semiring, where multiplication is associative.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np

from gustline.llm.pieces import WORD_END_PATTERN, Cell, PieceModel, backtrace

State = tuple[int, int]


class Chunk(NamedTuple):
    """The slice `text[first:last]` of a normalized text, with overlapping context on each side."""

    text: str
    first: int
    last: int


def split(model: PieceModel, text: str, size: int) -> Iterator[Chunk]:
    """Split a text every `size` characters, even mid-word. The last chunk includes the remainder."""
    boundaries = [*range(0, max(len(text) - size + 1, 1), size), len(text)]
    for start, end in pairwise(boundaries):
        context_start = max(start - model.longest, 0)
        yield Chunk(
            text[context_start : end + model.longest],
            start - context_start,
            end - context_start,
        )


def compute_transfer_matrix(model: PieceModel, chunk: Chunk) -> list[list[float]]:
    """Compute the best score from each entry state to each exit state, up to a constant."""
    reduced, _, _ = _split_off_middle(model, chunk)
    exit_states = _get_boundary_states(model, reduced.text, reduced.last)
    matrix = []
    for entry_state in _get_boundary_states(model, reduced.text, reduced.first):
        cells = _run_forward_pass(model, reduced, entry_state)
        exit_cells = (
            _compute_exit_cell(model, reduced, cells, entry_state, state)
            for state in exit_states
        )
        matrix.append([cell[0] if cell else -inf for cell in exit_cells])
    return matrix


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary on the best path through consecutive chunks, in order.

    The up-sweep multiplies adjacent matrices in a binary tree. The down-sweep uses each product's
    entry and exit states to determine the state between its factors.
    """
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[0::2], matrices[1::2], strict=False))
    products = [
        (left[:, :, None] + right[None, :, :]).max(axis=1) for left, right in pairs
    ]
    outer_states = find_best_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), (entry_index, exit_index) in zip(
        pairs, pairwise(outer_states), strict=False
    ):
        states += [
            entry_index,
            int((left[entry_index] + right[:, exit_index]).argmax()),
        ]
    return states + outer_states[len(pairs) :]


def backtrace_chunk(
    model: PieceModel, chunk: Chunk, entry_index: int, exit_index: int
) -> tuple[list[str], str, list[str]]:
    """Backtrace a chunk from its entry piece (exclusive) to its exit piece (inclusive).

    Returns the leading pieces, the untokenized whole words in the middle, and the trailing pieces.
    """
    reduced, middle_offset, middle = _split_off_middle(model, chunk)
    entry_state = _get_boundary_states(model, reduced.text, reduced.first)[entry_index]
    start, end = _get_boundary_states(model, reduced.text, reduced.last)[exit_index]
    cells = _run_forward_pass(model, reduced, entry_state)
    pieces = [*backtrace(cells[: start - entry_state[1] + 1]), reduced.text[start:end]]
    n_leading = (
        len(backtrace(cells[: middle_offset - entry_state[1] + 1])) if middle else 0
    )
    return pieces[:n_leading], middle, pieces[n_leading:]


def _split_off_middle(model: PieceModel, chunk: Chunk) -> tuple[Chunk, int, str]:
    """Remove the whole words away from both boundaries, since all paths segment them identically.

    Returns the reduced chunk, the offset of the removed words, and their text.
    """
    text, first, last = chunk
    limit = max(last - model.longest, 0)
    first_word_end = WORD_END_PATTERN.search(text, first + model.longest, limit)
    if not first_word_end:
        return chunk, 0, ""
    start = first_word_end.start()
    end = len(text[: text.rindex(" ", start, limit)].rstrip(" "))
    return (
        Chunk(text[:start] + text[end:], first, last - (end - start)),
        start,
        text[start:end],
    )


def _get_boundary_states(model: PieceModel, text: str, boundary: int) -> list[State]:
    if boundary == 0:
        return [(0, 0)]
    return [
        (start, end)
        for start in range(max(boundary - model.longest, 0), boundary)
        for end in range(boundary, min(start + model.longest, len(text)) + 1)
        if end - start == 1 or text[start:end] in model.ids
    ]


def _run_forward_pass(
    model: PieceModel, chunk: Chunk, entry_state: State
) -> list[Cell | None]:
    """Compute the lattice cells from the end of the entry piece up to the chunk's last character."""
    start, end = entry_state
    return model.forward(chunk.text[end : chunk.last - 1], after=chunk.text[start:end])


def _compute_exit_cell(
    model: PieceModel,
    chunk: Chunk,
    cells: list[Cell | None],
    entry_state: State,
    exit_state: State,
) -> Cell | None:
    start, end = exit_state
    return (
        model.step(cells[start - entry_state[1]], chunk.text[start:end])
        if start >= entry_state[1]
        else None
    )
