"""A minimal perfect hash function for 64-bit keys, using about four bits per key.

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed
into a smaller array (Limasset et al., 2017). A key's slot is the number of set bits before its own.
"""

from typing import NamedTuple

import numpy as np

_BITS_PER_KEY = 2


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(n_bits)).astype(np.int64)


class PerfectHash(NamedTuple):
    """Maps each of n keys to a unique slot from 0 to n - 1, without storing the keys."""

    level_sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct unsigned 64-bit keys."""
        if (np.diff(np.sort(keys)) == 0).any():
            raise ValueError("The keys of a perfect hash function must be distinct")
        levels = []
        while len(keys):
            n_bits = -(-len(keys) * _BITS_PER_KEY // 64) * 64
            positions = _bit_positions(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(is_unique)
            keys = keys[~is_unique[positions]]
        flags = np.concatenate([np.zeros(0, bool), *levels])
        return cls(
            np.array([len(level) for level in levels], np.int64),
            np.packbits(flags, bitorder="little").view("<u8"),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to either -1 or another key's slot."""
        popcounts = np.bitwise_count(self.bits).astype(np.int64)
        rank_offsets = np.cumsum(popcounts) - popcounts
        slots = np.full(len(keys), -1, np.int64)
        pending, level_offset = np.arange(len(keys)), 0
        for level, n_bits in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_offset + _bit_positions(keys[pending], level, n_bits), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            found = (self.bits[word] & mask) != 0
            rank = rank_offsets[word] + np.bitwise_count(
                self.bits[word] & (mask - np.uint64(1))
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            level_offset = level_offset + n_bits
        return slots
