"""CRC-32 of many word runs at once.

The checksum of a concatenation follows from those of its parts and the length of the second one:
crc(a + b) = shift(crc(a), len(b)) ^ crc(b), where ``shift`` is linear in the bits of its argument.
"""

from __future__ import annotations

import zlib

import numpy as np

SPACE = np.uint32(zlib.crc32(b" "))


def _tables() -> np.ndarray:
    """For 1, 2, 4, ... bytes, what ``shift`` makes of each value of each byte of a checksum."""
    images = [int(x) for x in (1 << np.arange(32, dtype=np.uint64))]
    zero = zlib.crc32(b"\0")
    images = [zlib.crc32(b"\0", x) ^ zero for x in images]
    out = np.zeros((31, 4, 256), np.uint32)
    for power in range(31):
        for place in range(4):
            for bit in range(8):
                out[power, place, 1 << bit : 2 << bit] = out[power, place, : 1 << bit] ^ np.uint32(images[8 * place + bit])
        images = [int(_apply(out[power], np.array([x], np.uint32))[0]) for x in images]
    return out


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = table[0][crc & 255]
    for place in (1, 2, 3):
        out ^= table[place][(crc >> np.uint32(8 * place)) & 255]
    return out


_SHIFTS = _tables()


def shift(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The part of crc(a + b) that comes from ``crc`` = crc(a), if b has ``length`` bytes."""
    crc = crc.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero(length >> power & 1)
        crc[at] = _apply(_SHIFTS[power], crc[at])
    return crc
