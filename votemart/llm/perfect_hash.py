"""A minimal perfect hash function using about four bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are rehashed into a smaller
array at the next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

from votemart.llm.words import mix64

_BITS_PER_KEY = 2
_WORD_BITS = 64


def _positions(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0], level) ^ keys[:, 1], level) % np.uint64(width)
    ).view(np.int64)


class PerfectHash:
    """Maps n distinct 128-bit keys, given as two 64-bit columns, one-to-one onto 0 .. n-1."""

    def __init__(self, bits: np.ndarray, widths: list[int]) -> None:
        self.bits, self.widths = bits, widths
        popcounts = np.bitwise_count(bits).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            width = -(-len(keys) * _BITS_PER_KEY // _WORD_BITS) * _WORD_BITS
            positions = _positions(keys, len(levels), width)
            levels.append(np.bincount(positions, minlength=width) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(bits, [len(level_bits) for level_bits in levels])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original key set get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending_indices = np.arange(len(keys))
        level_offset = 0
        for level, width in enumerate(self.widths):
            word, bit = np.divmod(
                level_offset + _positions(keys[pending_indices], level, width),
                _WORD_BITS,
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.bits[word] & mask != 0
            rank = self._ones_before[word] + np.bitwise_count(
                self.bits[word] & (mask - np.uint64(1))
            )
            slots[pending_indices[is_set]] = rank[is_set]
            pending_indices = pending_indices[~is_set]
            level_offset = level_offset + width
        return slots
