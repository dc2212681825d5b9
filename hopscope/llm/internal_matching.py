"""Internal pattern matching: find other occurrences of a substring within the same sequence.

The occurrences of a substring form a suffix array range. A wavelet tree over the suffix array finds the next occurrence
after any position without scanning that range (Keller et al., 2014). All query methods are vectorized.
"""

import numpy as np

from hopscope.llm.bit_vector import BitVector


class RangeSuccessor:
    """A wavelet tree over a permutation, stored level by level with all left children before the right ones."""

    def __init__(self, values: np.ndarray) -> None:
        self._size, self._levels = len(values), []
        for shift in reversed(range(len(values).bit_length())):
            goes_right = values & (1 << shift) != 0
            left_children = values.compress(~goes_right)
            self._levels.append((shift, BitVector.of(goes_right), len(left_children)))
            values = np.concatenate((left_children, values.compress(goes_right)))

    def after(self, ranges: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the smallest value above each bound in ``values[ranges[0]:ranges[1]]``, or ``len(values)`` if none."""
        ranks = self._count_below(ranges, bounds + 1)
        exists = ranks < ranges[1] - ranges[0]
        successors = np.full(len(bounds), self._size)
        successors[exists] = self._nth_smallest(ranges[:, exists], ranks[exists])
        return successors

    def _count_below(self, ranges: np.ndarray, limits: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(limits), np.int64)
        for shift, bits, left_size in self._levels:
            ones = bits.rank(ranges)
            goes_right = limits >> shift & 1
            zeros = ranges - ones
            counts += goes_right * (zeros[1] - zeros[0])
            ranges = np.where(goes_right, left_size + ones, zeros)
        return counts

    def _nth_smallest(self, ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        values = np.zeros(len(ranks), np.int64)
        for _, bits, left_size in self._levels:
            ones = bits.rank(ranges)
            zeros = ranges - ones
            goes_right = ranks >= zeros[1] - zeros[0]
            values = 2 * values + goes_right
            ranks = ranks - goes_right * (zeros[1] - zeros[0])
            ranges = np.where(goes_right, left_size + ones, zeros)
        return values


class SequenceIndex:
    """A suffix array built by prefix doubling. The last symbol of the sequence must be unique.

    ``names[k]`` maps each position to the first suffix array row that starts with the same 2 ** k symbols. There is
    one level for every k at which some substring of that length still repeats.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.size, self.names = len(symbols), []
        suffixes = np.arange(self.size, dtype=np.int32)
        tied_rows = np.arange(self.size, dtype=np.int32)
        ranks = np.empty(self.size, np.int32)
        keys = symbols
        while len(tied_rows):
            order = np.argsort(keys)
            positions = suffixes[tied_rows][order]
            keys = keys[order]
            is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
            suffixes[tied_rows], ranks[positions] = positions, np.maximum.accumulate(
                tied_rows * is_boundary[:-1]
            )
            is_tied = ~(is_boundary[:-1] & is_boundary[1:])
            tied_rows = tied_rows[is_tied]
            positions = positions[is_tied]
            keys = (
                ranks[positions].astype(np.int64) * self.size
                + ranks[positions + (1 << len(self.names))]
            )
            if len(tied_rows):
                self.names.append(ranks.copy())
        self.positions = RangeSuccessor(suffixes)

    def repeated_blocks(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and suffix array ranges of aligned blocks of 2 ** level symbols that repeat."""
        ranks = self.names[level]
        first_rows = ranks[:: 1 << level].astype(np.int64)
        counts = np.bincount(ranks)[first_rows]
        blocks = np.flatnonzero(counts > 1)
        return blocks << level, np.stack(
            [first_rows[blocks], (first_rows + counts)[blocks]]
        )

    def agreement_from(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at each pair of distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            lengths += (ranks[left + lengths] == ranks[right + lengths]) * (1 << level)
        return lengths

    def agreement_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length just before each pair of positions. Requires ``left < right``."""
        lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self.names))):
            extended = lengths + (1 << level)
            is_match = ranks.take(left - extended, mode="clip") == ranks.take(
                right - extended, mode="clip"
            )
            lengths = np.where(is_match & (extended <= left), extended, lengths)
        return lengths
