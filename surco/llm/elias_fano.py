"""Elias-Fano code of a non-decreasing list of integers, with constant-time select.

Each value is cut in two.  The low bits are packed side by side; the high parts
are written in unary, so value i sets bit ``high + i`` of one bit vector.  That takes
about ``2 + log2(largest / count)`` bits a value.  The position of every 512th set
bit is kept as a 32-bit number, from which ``select`` scans to any value.
"""

from __future__ import annotations

import struct

import numpy as np

STEP = 512
HEADER = struct.Struct("<QQB")


def encode(values: np.ndarray) -> bytes:
    """Code of non-negative, non-decreasing integers."""
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
    low = np.packbits((values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1) > 0, bitorder="little")
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.bool_)
    bits[ones] = True
    return HEADER.pack(n, top, low_bits) + ones[::STEP].astype("<u4").tobytes() + low.tobytes() + np.packbits(bits, bitorder="little").tobytes()


class EliasFano:
    """Reads coded values straight from the bytes."""

    def __init__(self, data: bytes):
        self.n, top, self.low_bits = HEADER.unpack_from(data)
        at = HEADER.size
        samples = -(-self.n // STEP)
        self.samples = np.frombuffer(data, "<u4", samples, at)
        at += 4 * samples
        size = -(-self.n * self.low_bits // 8)
        self.low = np.frombuffer(data, np.uint8, size, at)
        self.high = np.frombuffer(data, np.uint8, -1, at + size)

    def __len__(self) -> int:
        return self.n

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.uint64)
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(-1, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """Value i."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // STEP]), i % STEP
        byte = at // 8
        skip = np.unpackbits(self.high[byte : byte + 1], bitorder="little")[: at % 8].sum()
        left += int(skip)
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 128], bitorder="little"))
            if left < len(ones):
                high = 8 * byte + int(ones[left]) - i
                return high << self.low_bits | int(self._low(i, i + 1)[0])
            left -= len(ones)
            byte += 128

    def values(self) -> np.ndarray:
        """All values, in order."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        high = (ones - np.arange(self.n)).astype(np.uint64)
        return high << np.uint64(self.low_bits) | self._low(0, self.n)
