"""A wavelet matrix: a token sequence as bit planes, searchable without unpacking it.

Plane by plane from the highest bit, tokens with a 0 move before those with a 1, in order. Counting the
ones before a position (rank) follows a token down the planes, finding the n-th one (select) leads back up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bits between stored counts of ones.
RANK_BITS = 4096


@dataclass
class WaveletMatrix:
    size: int
    planes: np.ndarray  # one row of packed bits for each plane
    ranks: np.ndarray  # ones before every RANK_BITS-th position of each plane

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        """The matrix of unsigned tokens below two to the power ``bits``."""
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, ranks = [], []
        for bit in reversed(range(bits)):
            ones = (tokens >> tokens.dtype.type(bit)) & 1 != 0
            planes.append(np.packbits(ones))
            padded = np.zeros(-(-len(ones) // RANK_BITS) * RANK_BITS, bool)
            padded[:len(ones)] = ones
            ranks.append(np.concatenate([[0], np.cumsum(padded.reshape(-1, RANK_BITS).sum(1))]))
            tokens = np.concatenate([np.compress(~ones, tokens), np.compress(ones, tokens)])
        return cls(len(tokens), np.stack(planes), np.stack(ranks).astype(np.uint32))

    @classmethod
    def load(cls, size: int, bits: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        return cls(size, np.frombuffer(planes, np.uint8).reshape(bits, -1), np.frombuffer(ranks, "<u4").reshape(bits, -1))

    def _ones(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane], count=self.size).view(bool)

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.ranks[plane, -1])

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        bits = len(self.planes)
        out = np.zeros(self.size, np.uint16 if bits <= 16 else np.uint32)
        for plane in reversed(range(bits)):
            ones, zeros = self._ones(plane), self._zeros(plane)
            above = np.empty_like(out)
            above[np.flatnonzero(~ones)] = out[:zeros]
            above[np.flatnonzero(ones)] = out[zeros:] | out.dtype.type(1 << (bits - 1 - plane))
            out = above
        return out

    def rank(self, plane: int, position: int) -> int:
        """Ones before a position of a plane."""
        block = position // RANK_BITS
        rest = np.unpackbits(self.planes[plane, block * RANK_BITS // 8:-(-position // 8)], count=position - block * RANK_BITS)
        return int(self.ranks[plane, block]) + int(rest.sum())

    def select(self, plane: int, value: int, nth: int) -> int:
        """Position of the ``nth`` bit (from 0) with the given value in a plane."""
        before = self.ranks[plane].astype(np.int64)
        if not value:
            before = np.minimum(np.arange(len(before)) * RANK_BITS, self.size) - before
        block = int(np.searchsorted(before, nth, "right")) - 1
        start = block * RANK_BITS
        bits = np.unpackbits(self.planes[plane, start // 8:(start + RANK_BITS) // 8], count=min(RANK_BITS, self.size - start))
        return start + int(np.flatnonzero(bits == value)[nth - before[block]])

    def token_at(self, position: int) -> int:
        """The token at a position."""
        token = 0
        for plane in range(len(self.planes)):
            one = int(self.planes[plane, position // 8]) >> (7 - position % 8) & 1
            ones = self.rank(plane, position)
            position = self._zeros(plane) + ones if one else position - ones
            token = token << 1 | one
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        bits = len(self.planes)
        if token >> bits:
            return 0, 0
        for plane in range(bits):
            low, high = self.rank(plane, start), self.rank(plane, end)
            if token >> (bits - 1 - plane) & 1:
                start, end = self._zeros(plane) + low, self._zeros(plane) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs from ``start`` to before ``end``."""
        low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def positions(self, token: int) -> list[int]:
        """All positions of a token, ascending."""
        found = []
        for at in range(*self._range(token, 0, self.size)):
            for plane in reversed(range(len(self.planes))):
                one = token >> (len(self.planes) - 1 - plane) & 1
                at = self.select(plane, one, at - self._zeros(plane) if one else at)
            found.append(at)
        return found
