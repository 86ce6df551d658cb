"""Golomb-Rice coding of sorted integers.

Each delta between consecutive values is divided by a power of two near the mean delta. The remainder is encoded in
binary and the quotient in unary. All remainders are stored before all quotients, so decoding can be vectorised.
"""

import struct

import numpy as np

# Header fields: value count and remainder bit width.
_HEADER = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode ascending, non-negative int64 values (duplicates allowed) in about log2(mean delta) + 1.5 bits each."""
    deltas = np.diff(values, prepend=0)
    bit_width = max(int(deltas.sum()) // max(len(deltas), 1), 1).bit_length() - 1
    remainders = np.empty((bit_width, len(deltas)), np.uint8)
    for bit in range(bit_width):
        remainders[bit] = (deltas >> bit) & 1
    end_offsets = np.cumsum((deltas >> bit_width) + 1)
    quotients = np.zeros(end_offsets.max(initial=0), np.uint8)
    quotients[end_offsets - 1] = 1
    return (
        struct.pack(_HEADER, len(deltas), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` into the original values."""
    count, bit_width = struct.unpack_from(_HEADER, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
    )
    deltas = (
        np.diff(np.flatnonzero(bits[bit_width * count :]), prepend=-1) - 1
    ) << bit_width
    for bit, remainders in enumerate(
        bits[: bit_width * count].reshape(bit_width, count)
    ):
        deltas |= remainders.astype(np.int64) << bit
    return np.cumsum(deltas)
