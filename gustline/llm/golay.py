"""Blocking keys from the binary Golay code for matching fingerprints within Hamming distance 3.

The (23, 12) Golay code is perfect: every 23-bit word is within distance 3 of exactly one codeword,
its *nearest* codeword. After a single bit flip, that codeword is still *near* (within distance 4),
and no word has more than six near codewords. So if two words differ in at most one bit, each is
near the other's nearest codeword.

A fingerprint is split into three segments. Three differing bits are distributed as 3-0-0, 2-1-0 or
1-1-1: either one segment is equal and another differs in at most one bit, or all three differ in
one bit. This gives seven key families, each 33 to 36 bits wide:

- six that combine one exact segment with a codeword index of another, and
- one that combines a codeword index from each of the three segments.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_LENGTH, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEAR_CODEWORDS = 6

# Bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_FAMILY_SHIFT = 3 * _INDEX_BITS


def _build_check_table() -> np.ndarray:
    """Build a lookup table of each codeword's low 11 check bits, indexed by its high 12 bits."""
    remainders = np.arange(2**_INDEX_BITS) << _CHECK_BITS
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        remainders ^= (remainders >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return remainders


_CHECK_TABLE = _build_check_table()


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    return _CHECK_TABLE[words >> _CHECK_BITS] ^ words & 2**_CHECK_BITS - 1


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to 4 bits, lowest weight first, padded with -1."""
    bit_positions = (
        bits for weight in range(5) for bits in combinations(range(_LENGTH), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((2**_CHECK_BITS, _MAX_NEAR_CODEWORDS), -1)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table


_ERROR_TABLE = _build_error_table()


def find_near_codewords(words: np.ndarray) -> np.ndarray:
    """Return indices of codewords within 4 bits of each word, nearest first. Padding is negative."""
    return (words[:, None] ^ _ERROR_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def compute_key_families(fingerprints: np.ndarray) -> list[np.ndarray]:
    """Return one array per key family, with a row of keys per fingerprint. Padding is negative.

    Each row starts with the home key, which is built from the nearest codewords. For any two
    fingerprints within `MAX_DISTANCE` bits, there is a family in which each one's keys include
    the other's home key.
    """
    segments = [fingerprints >> offset & 2**width - 1 for offset, width in _SEGMENTS]
    near_codewords = [find_near_codewords(segment) for segment in segments]
    families = [
        segments[exact][:, None] << _INDEX_BITS | near_codewords[fuzzy]
        for exact, fuzzy in permutations(range(3), 2)
    ]
    triples = (
        near_codewords[0][:, :, None, None] << 2 * _INDEX_BITS
        | near_codewords[1][:, None, :, None] << _INDEX_BITS
        | near_codewords[2][:, None, None, :]
    )
    families.append(triples.reshape(-1, _MAX_NEAR_CODEWORDS**3))
    return [
        family_id << _FAMILY_SHIFT | keys for family_id, keys in enumerate(families)
    ]
