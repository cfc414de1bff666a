"""Byte-aligned encoding of 32-bit integers, with separate control and data streams.

Each value is stored in one to four little-endian bytes. Its length minus one takes two bits of a
control byte, lowest bits first. This is Stream VByte (Lemire, Kurz and Rupp, 2018): the decoder
locates the bytes of four values with a single table lookup on the control byte.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Lookup tables by control byte: the lengths of its four values and which of the 16 bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(n_values: int) -> int:
    return (n_values + 3) // 4


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros((control_size(len(values)), 4), np.uint8)
    for bits in (8, 16, 24):
        length_codes.ravel()[: len(values)] += values >= 2**bits
    control = np.bitwise_or.reduce(
        [length_codes[:, slot] << shift for slot, shift in enumerate(_SHIFTS)]
    )
    return control, values.view(np.uint8)[_get_data_byte_indices(control, len(values))]


def unpack(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode `n_values` integers from the output of `pack`."""
    values = np.zeros(n_values, "<u4")
    values.view(np.uint8)[_get_data_byte_indices(control, n_values)] = data
    return values


def _get_data_byte_indices(control: np.ndarray, n_values: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * n_values])
