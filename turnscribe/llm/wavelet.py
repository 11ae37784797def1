"""A wavelet matrix: a token sequence as compressed bit planes with rank directories.

The planes hold the tokens' bits from the highest to the lowest; before each next plane the
tokens are dealt stably into those with bit 0 and those with bit 1. Counting ones up to a
position (rank) is then all it takes to read a token, to count a token's occurrences and to
find them, and each step opens a single block of every plane.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

MAGIC = b"WVLT0001"
BLOCK_BITS = 1 << 16
HEADER = "<8sQII"


def ones(data: bytes) -> int:
    return int.from_bytes(data, "little").bit_count()


def flags(packed: np.ndarray, length: int) -> pa.BooleanArray:
    """Packed bits as an Arrow mask, whose filter is several times faster than numpy's."""
    return pa.BooleanArray.from_buffers(pa.bool_(), length, [None, pa.py_buffer(packed)])


class WaveletMatrix:
    """``blocks[plane][k]`` are compressed bits, ``ranks[plane, k]`` the ones before block k."""

    def __init__(self, length: int, ranks: np.ndarray, blocks: list[list[bytes]]):
        self.length, self.ranks, self.blocks = length, ranks, blocks
        self.opened: dict[tuple[int, int], bytes] = {}

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        """From non-negative integers below 2**32; the number of planes follows the largest."""
        order = np.ascontiguousarray(tokens, dtype=np.uint32)
        planes = max(1, int(order.max()).bit_length()) if len(order) else 1
        if planes <= 16:
            order = order.astype(np.uint16)
        count = -(-len(order) // BLOCK_BITS)
        ranks, blocks = np.zeros((planes, count + 1), dtype=np.uint64), []
        for plane in range(planes):
            bit = (order >> order.dtype.type(planes - 1 - plane) & order.dtype.type(1)).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            parts = [packed[k * BLOCK_BITS // 8:(k + 1) * BLOCK_BITS // 8].tobytes() for k in range(count)]
            ranks[plane, 1:] = np.cumsum([ones(p) for p in parts], dtype=np.uint64)
            blocks.append([pa.compress(p, codec="zstd", asbytes=True) for p in parts])
            values = pa.array(order)
            order = np.concatenate([values.filter(flags(packed, len(order))).to_numpy() for packed in (~packed, packed)])
        return cls(len(tokens), ranks, blocks)

    def to_bytes(self) -> bytes:
        planes, count = len(self.blocks), self.ranks.shape[1] - 1
        sizes = np.array([[len(b) for b in row] for row in self.blocks], dtype=np.uint32).reshape(planes, count)
        head = struct.pack(HEADER, MAGIC, self.length, planes, count)
        return b"".join([head, self.ranks.astype("<u8").tobytes(), sizes.astype("<u4").tobytes(),
                         *(b for row in self.blocks for b in row)])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, length, planes, count = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a wavelet-matrix file")
        at = struct.calcsize(HEADER)
        ranks = np.frombuffer(data, "<u8", planes * (count + 1), at).reshape(planes, count + 1)
        at += ranks.nbytes
        sizes = np.frombuffer(data, "<u4", planes * count, at).reshape(planes, count)
        ends = np.cumsum(sizes.ravel(), dtype=np.int64) + at + sizes.nbytes
        starts = ends - sizes.ravel()
        blocks = [[data[starts[p * count + k]:ends[p * count + k]] for k in range(count)] for p in range(planes)]
        return cls(length, ranks, blocks)

    def _bits(self, plane: int, block: int) -> bytes:
        key = plane, block
        if key not in self.opened:
            size = (min(BLOCK_BITS, self.length - block * BLOCK_BITS) + 7) // 8
            self.opened[key] = pa.decompress(self.blocks[plane][block], size, codec="zstd", asbytes=True)
        return self.opened[key]

    def _zeros(self, plane: int) -> int:
        return self.length - int(self.ranks[plane, -1])

    def _rank(self, plane: int, position: int) -> int:
        """Ones of a plane before ``position``."""
        block, rest = divmod(position, BLOCK_BITS)
        if not rest:
            return int(self.ranks[plane, block])
        head = int.from_bytes(self._bits(plane, block)[:(rest + 7) // 8], "little") & ((1 << rest) - 1)
        return int(self.ranks[plane, block]) + head.bit_count()

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of ``bit`` in a plane."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            before = self._rank(plane, middle + 1)
            if (before if bit else middle + 1 - before) <= k:
                low = middle + 1
            else:
                high = middle
        return low

    def __getitem__(self, position: int) -> int:
        """The token at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        token = 0
        for plane in range(len(self.blocks)):
            before = self._rank(plane, position)
            bit = self._rank(plane, position + 1) - before
            token = token << 1 | bit
            position = self._zeros(plane) + before if bit else position - before
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie behind the last plane."""
        start, planes = 0, len(self.blocks)
        if token >> planes:
            return 0, 0
        for plane in range(planes):
            a, b = self._rank(plane, start), self._rank(plane, end)
            start, end = (self._zeros(plane) + a, self._zeros(plane) + b) if token >> (planes - 1 - plane) & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (in all by default)."""
        start, stop = self._range(token, self.length if end is None else end)
        return stop - start

    def find(self, token: int, k: int = 0) -> int:
        """Position of the ``k``-th (from 0) occurrence of ``token``."""
        start, stop = self._range(token, self.length)
        if not 0 <= k < stop - start:
            raise ValueError(f"token {token} occurs {stop - start} times")
        position = start + k
        for plane in reversed(range(len(self.blocks))):
            bit = token >> (len(self.blocks) - 1 - plane) & 1
            position = self._select(plane, bit, position - self._zeros(plane) if bit else position)
        return position

    def tokens(self) -> np.ndarray:
        """The whole sequence, put together from the lowest plane upwards."""
        planes = len(self.blocks)
        order = np.zeros(self.length, dtype=np.uint32)
        for plane in reversed(range(planes)):
            packed = b"".join(self._bits(plane, k) for k in range(len(self.blocks[plane])))
            bit = np.unpackbits(np.frombuffer(packed, np.uint8), count=self.length, bitorder="little").astype(bool)
            above, zeros = np.empty_like(order), self._zeros(plane)
            above[~bit] = order[:zeros]
            above[bit] = order[zeros:] | np.uint32(1 << (planes - 1 - plane))
            order = above
        return order
