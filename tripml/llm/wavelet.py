"""A wavelet matrix over token ids: one bit-plane per binary digit, with rank directories.

Each plane holds one digit of every id, highest digit first, in an order that keeps the ids
with a 0 before those with a 1 for the next plane. Access, counting and occurrence lookup
then take one or two rank or select steps per plane, whatever the number of ids.
"""

import struct
from dataclasses import dataclass

import numpy as np
import zstandard

BLOCK_BITS = 512  # bits per entry of a rank directory


class Plane:
    """Bits with constant-time rank and logarithmic select."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size
        padded = np.zeros(-(-max(size, 1) // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
        padded[: len(packed)] = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(padded.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.int64))]
        self.ones = int(self.before[-1])
        self.zeros = size - self.ones

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size).view(bool)

    def __getitem__(self, i: int) -> int:
        return int(self.packed[i >> 3] >> (7 - (i & 7)) & 1)

    def rank(self, bit: int, i: int) -> int:
        """How many of the first ``i`` bits equal ``bit``."""
        block = i // BLOCK_BITS
        part = np.unpackbits(self.packed[block * BLOCK_BITS // 8: -(-i // 8)], count=i - block * BLOCK_BITS)
        ones = int(self.before[block]) + int(part.sum())
        return ones if bit else i - ones

    def select(self, bit: int, k: int) -> int:
        """Position of the ``k``-th bit, from 0, that equals ``bit``."""
        starts = np.arange(len(self.before)) * BLOCK_BITS
        counts = self.before if bit else starts - self.before
        block = int(np.searchsorted(counts, k, side="right")) - 1
        low = block * BLOCK_BITS
        part = np.unpackbits(self.packed[low // 8: (low + BLOCK_BITS) // 8], count=min(BLOCK_BITS, self.size - low))
        return low + int(np.flatnonzero(part == bit)[k - int(counts[block])])


@dataclass
class WaveletMatrix:
    size: int
    planes: list[Plane]

    @classmethod
    def build(cls, ids: np.ndarray, digits: int) -> "WaveletMatrix":
        planes, ids = [], ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in reversed(range(digits)):
            ones = ids & ids.dtype.type(1 << digit) != 0
            planes.append(Plane(np.packbits(ones), len(ids)))
            ids = np.concatenate([ids[np.flatnonzero(~ones)], ids[np.flatnonzero(ones)]])
        return cls(len(ids), planes)

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for plane in self.planes:
            bit = plane[i]
            value = value << 1 | bit
            i = plane.rank(bit, i) + (plane.zeros if bit else 0)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for plane, digit in zip(self.planes, reversed(range(len(self.planes))), strict=True):
            bit = value >> digit & 1
            shift = plane.zeros if bit else 0
            start, end = plane.rank(bit, start) + shift, plane.rank(bit, end) + shift
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of an id among the first ``end`` positions, or in all."""
        if value >> len(self.planes):
            return 0
        start, stop = self._range(value, self.size if end is None else end)
        return stop - start

    def find(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence of an id, from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(f"id {value} has no occurrence {k}")
        at = self._range(value, self.size)[0] + k
        for digit, plane in enumerate(reversed(self.planes)):
            bit = value >> digit & 1
            at = plane.select(bit, at - (plane.zeros if bit else 0))
        return at

    def to_array(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, plane in enumerate(reversed(self.planes)):
            ones, out = plane.bits(), np.empty_like(ids)
            out[np.flatnonzero(~ones)] = ids[: plane.zeros]
            out[np.flatnonzero(ones)] = ids[plane.zeros:] | ids.dtype.type(1 << digit)
            ids = out
        return ids

    def to_bytes(self) -> bytes:
        packer = zstandard.ZstdCompressor(level=1)
        parts = [packer.compress(p.packed.tobytes()) for p in self.planes]
        return struct.pack(f"<QI{len(parts)}I", self.size, len(parts), *map(len, parts)) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        size, n = struct.unpack_from("<QI", data)
        at, planes = 12 + 4 * n, []
        for length in struct.unpack_from(f"<{n}I", data, 12):
            packed = zstandard.ZstdDecompressor().decompress(data[at: at + length], max_output_size=-(-size // 8) + 1)
            planes.append(Plane(np.frombuffer(packed, np.uint8), size))
            at += length
        return cls(size, planes)
