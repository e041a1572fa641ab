"""Byte-aligned variable-length encoding for unsigned 32-bit integers, with separate control and data streams.

Each integer takes one to four data bytes, in little-endian order. Each control byte stores the lengths, minus one, of
four integers, starting at its lowest two bits. This is the Stream VByte layout (Lemire, Kurz and Rupp, 2018).
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 4

# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four integers.
BYTE_MASKS = (
    np.arange(4)
    <= (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3)[:, :, None]
).reshape(256, 16)


def n_control_bytes(n_values: int) -> int:
    return -(-n_values // GROUP_SIZE)


def _stored_byte_indices(control: np.ndarray, n_values: int) -> np.ndarray:
    return np.flatnonzero(BYTE_MASKS.take(control, axis=0).ravel()[: 4 * n_values])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as (control bytes, data bytes)."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(GROUP_SIZE * n_control_bytes(len(values)), np.uint8)
    for threshold in (1 << 8, 1 << 16, 1 << 24):
        length_codes[: len(values)] += values >= threshold
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, values.view(np.uint8)[_stored_byte_indices(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode integers in a vectorized pass, using one table lookup per control byte to scatter the data bytes."""
    buffer = np.zeros(4 * n_values, np.uint8)
    buffer[_stored_byte_indices(control, n_values)] = data
    return buffer.view("<u4")
