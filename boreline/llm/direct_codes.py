"""Directly addressable codes: token ids in byte levels, any of which can be read alone.

An id is cut into bytes, lowest first.  Level 0 holds the first byte of every
id, level 1 the second byte of those that have one, and so on.  One bit per
byte says whether the id goes on in the next level; the count of set bits
before it (from a directory entry per 512 bits and the bits since) is the
place there.  Leading ids in a vocabulary are the frequent ones, so many take
a single byte.

Layout, all little-endian: the mark ``DACODES1``, the number of levels and the
number of bytes in each (64-bit), then per level the bytes, the bits padded to
whole blocks, and the directory (64-bit).
"""

from __future__ import annotations

import numpy as np

MARK = b"DACODES1"
BLOCK = 512


def _sections(n: int) -> tuple[int, int, int]:
    blocks = n // BLOCK + 1
    return n, blocks * BLOCK // 8, blocks * 8


def encode_ids(ids: np.ndarray) -> bytes:
    sizes, parts, rest = [], [], ids.astype(np.uint32)
    while True:
        chunk, rest = (rest & 255).astype(np.uint8), rest >> 8
        more = rest > 0
        bits = np.zeros((len(chunk) // BLOCK + 1) * BLOCK, bool)
        bits[:len(more)] = more
        ones = bits.reshape(-1, BLOCK).sum(axis=1)
        sizes.append(len(chunk))
        parts += [chunk.tobytes(), np.packbits(bits, bitorder="little").tobytes(),
                  (np.cumsum(ones) - ones).astype("<u8").tobytes()]
        if not more.any():
            return MARK + np.array([len(sizes), *sizes], "<u8").tobytes() + b"".join(parts)
        rest = rest[more]


class IdFile:
    """Reads ids from an open file with ``read_at(n_bytes, offset)``, touching only what it needs."""

    def __init__(self, file):
        self.read_at = file.read_at
        if self.read_at(len(MARK), 0) != MARK:
            raise ValueError("not a file of directly addressable codes")
        at = len(MARK) + 8
        n_levels = int(self._array(at - 8, 1, "<u8")[0])
        self.sizes = [int(n) for n in self._array(at, n_levels, "<u8")]
        self.starts, at = [], at + 8 * n_levels
        for n in self.sizes:
            self.starts.append(at)
            at += sum(_sections(n))

    def __len__(self) -> int:
        return self.sizes[0]

    def _array(self, at: int, n: int, kind: str) -> np.ndarray:
        return np.frombuffer(self.read_at(n * np.dtype(kind).itemsize, at), kind)

    def _bits(self, level: int, start: int, stop: int) -> np.ndarray:
        at = self.starts[level] + self.sizes[level]
        packed = self._array(at + start // 8, (stop + 7) // 8 - start // 8, "u1")
        return np.unpackbits(packed, bitorder="little")[start % 8:start % 8 + stop - start].astype(bool)

    def _rank(self, level: int, at: int) -> int:
        chunk, bits, _ = _sections(self.sizes[level])
        before = self._array(self.starts[level] + chunk + bits + at // BLOCK * 8, 1, "<u8")[0]
        return int(before) + int(self._bits(level, at - at % BLOCK, at).sum())

    def read(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Ids from ``start`` up to ``stop``."""
        ids = self._array(self.starts[level] + start, stop - start, "u1").astype(np.uint32)
        more = self._bits(level, start, stop)
        if more.any():
            first = self._rank(level, start)
            ids[more] |= self.read(first, first + int(more.sum()), level + 1) << np.uint32(8)
        return ids

    def __getitem__(self, at: int) -> int:
        return int(self.read(at, at + 1)[0])
