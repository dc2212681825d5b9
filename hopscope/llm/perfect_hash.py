"""A minimal perfect hash function as a cascade of bitmaps (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bitmap. Collision-free keys set their bit, and colliding keys are rehashed into a smaller one.
A key's slot is the rank of its bit (the number of set bits before it). This takes about 3.3 bits and 1.6 probes per key.
"""

from typing import NamedTuple

import numpy as np

from hopscope.llm.batches import lengths_to_offsets
from hopscope.llm.bit_vector import BitVector

BITS_PER_UNPLACED_KEY = 2
# The increment and the two multipliers of the SplitMix64 generator.
INCREMENT = 0x9E3779B97F4A7C15
FIRST_FACTOR = 0xBF58476D1CE4E5B9
SECOND_FACTOR = 0x94D049BB133111EB


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = keys.view(np.uint64) + (level + 1) * INCREMENT % 2**64
    mixed = (mixed ^ mixed >> 30) * FIRST_FACTOR
    mixed = (mixed ^ mixed >> 27) * SECOND_FACTOR
    return ((mixed ^ mixed >> 31) % size).astype(np.int64)


class PerfectHash(NamedTuple):
    """Maps n distinct 64-bit keys one-to-one onto the slots 0 to n - 1."""

    level_sizes: np.ndarray
    bits: BitVector

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over the distinct values in ``keys``, which must be non-empty."""
        pending, levels = np.unique(keys), []
        while len(pending):
            size = BITS_PER_UNPLACED_KEY * len(pending)
            positions = _places(pending, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending = pending[~levels[-1][positions]]
        return cls(np.array([*map(len, levels)]), BitVector.of(np.concatenate(levels)))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes.tolist())
        ):
            positions = start + _places(keys[pending], level, size)
            found = self.bits.get(positions)
            slots[pending[found]] = self.bits.rank(positions[found])
            if not len(pending := pending[~found]):
                break
        return slots
