"""Packed bit vector with vectorized access and rank queries."""

import numpy as np

ONE = np.uint64(1)


class BitVector:
    """Bits packed into 64-bit words, with cumulative popcounts for constant-time rank queries."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        """Pack a boolean array, padding it so that a rank query at ``len(bits)`` is always valid."""
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, (len(bits) // 64 + 1) * 8 - len(packed))).view("<u8")
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_bits_mask = (ONE << (positions & 63).astype(np.uint64)) - ONE
        return self._before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_bits_mask
        )
