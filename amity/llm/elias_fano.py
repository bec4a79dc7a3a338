"""Elias-Fano coding of ascending whole numbers, with select.

Each value is split: its low bits stand side by side, its high part is written
in unary into a bit field that has one 1 for each value. That takes about
``2 + log2(largest / count)`` bits a value. The position of every 256th 1 is
kept beside the field, so ``select`` reads one value without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QBQ")
_SAMPLED = 256


def encode(values: np.ndarray) -> bytes:
    """Encode ascending values of 0 or more; equal neighbours are fine."""
    values = np.asarray(values, dtype=np.int64)
    n = len(values)
    if not n:
        return _HEADER.pack(0, 0, 0)
    low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
    ones = (values >> low_bits) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1, dtype=bool)
    high[ones] = True
    low = (values[:, None] >> np.arange(low_bits)) & 1
    field = np.packbits(high, bitorder="little").tobytes()
    return b"".join(
        [
            _HEADER.pack(n, low_bits, len(field)),
            ones[::_SAMPLED].astype("<u8").tobytes(),
            field,
            np.packbits(low.astype(bool).ravel(), bitorder="little").tobytes(),
        ]
    )


class EliasFano:
    """Reads what ``encode`` wrote, in place."""

    def __init__(self, data: bytes | memoryview, offset: int = 0) -> None:
        self.count, self._low_bits, field = _HEADER.unpack_from(data, offset)
        offset += _HEADER.size
        samples = -(-self.count // _SAMPLED)
        self._samples = np.frombuffer(data, "<u8", samples, offset)
        self._high = np.frombuffer(data, np.uint8, field, offset + 8 * samples)
        offset += 8 * samples + field
        self._low = np.frombuffer(data, np.uint8, -(-self.count * self._low_bits // 8), offset)
        #: Where the bytes end.
        self.end = offset + len(self._low)

    def _low_parts(self, first: int, count: int) -> np.ndarray:
        begin, end = first * self._low_bits, (first + count) * self._low_bits
        bits = np.unpackbits(self._low[begin // 8 : -(-end // 8)], bitorder="little")
        bits = bits[begin % 8 : begin % 8 + end - begin].reshape(count, self._low_bits).astype(np.int64)
        return bits @ (np.int64(1) << np.arange(self._low_bits, dtype=np.int64))

    def all(self) -> np.ndarray:
        """Every value."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        return ((ones - np.arange(self.count)) << self._low_bits) | self._low_parts(0, self.count)

    def select(self, i: int) -> int:
        """The value at index ``i``."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        position, left = int(self._samples[i // _SAMPLED]), i % _SAMPLED
        byte, skip = position // 8, position % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self._high[byte : byte + 64], bitorder="little")[skip:])
            if left < len(ones):
                one = 8 * byte + skip + int(ones[left])
                return ((one - i) << self._low_bits) | int(self._low_parts(i, 1)[0])
            left, byte, skip = left - len(ones), byte + 64, 0
