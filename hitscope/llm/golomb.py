"""Golomb coding of sorted integers, with a power of two as the divisor (a Rice code).

Each gap is split into a unary quotient and a fixed-width remainder. For n values drawn from a range of size u, this
takes about log2(u / n) + 1.5 bits per value. The encoded layout is a header, then all remainders, then all quotients.
"""

import struct

import numpy as np

# Header fields: first value, number of gaps, remainder width in bits.
_HEADER = struct.Struct("<qIB")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of ascending, non-negative 64-bit integers."""
    gaps = np.diff(values)
    width = max((int(values[-1] - values[0]) // max(len(gaps), 1)).bit_length() - 1, 0)
    remainders = np.unpackbits(
        gaps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :width]
    quotient_ends = np.cumsum((gaps >> width) + 1)
    quotients = np.zeros(quotient_ends.max(initial=0), np.uint8)
    quotients[quotient_ends - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return _HEADER.pack(values[0], len(gaps), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original integers."""
    first_value, num_gaps, width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded[_HEADER.size :], np.uint8))
    remainders = bits[: num_gaps * width].reshape(num_gaps, width) @ (
        1 << np.arange(width)
    )
    quotients = np.diff(np.flatnonzero(bits[num_gaps * width :]), prepend=-1) - 1
    return np.cumsum(np.concatenate([[first_value], quotients << width | remainders]))
