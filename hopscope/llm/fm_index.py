"""An FM-index (Ferragina and Manzini, 2000) over one shard's symbols, with vectorised multi-phrase search."""

import numpy as np

from hopscope.llm.batches import lengths_to_offsets
from hopscope.llm.bit_vector import BitVector

SAMPLE_STEP = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel."""
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    base = max(size, int(symbols.max()) + 1)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * base + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        suffix_array[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length = 2 * prefix_length
    return suffix_array


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit. In each level, all left children precede all right ones."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & (1 << shift) != 0
            left_children = symbols.compress(~is_right)
            self._levels.append((shift, BitVector.of(is_right), len(left_children)))
            symbols = np.concatenate((left_children, symbols.compress(is_right)))
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must occur in the sequence."""
        for shift, bits, left_size in self._levels:
            ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, left_size + ones, positions - ones
            )
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and the number of its earlier occurrences."""
        symbols = np.zeros_like(positions)
        for _, bits, left_size in self._levels:
            is_right = bits.get(positions)
            ones = bits.rank(positions)
            symbols = 2 * symbols + is_right
            positions = np.where(is_right, left_size + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols in a wavelet tree, with every 16th suffix position sampled.

    A row is an index into the suffix array.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self._counts = np.bincount(symbols)
        self._first_rows = lengths_to_offsets(self._counts)
        self._transform = WaveletTree(symbols[suffix_array - 1], len(self._counts))
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._sampled = BitVector.of(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each phrase ``symbols[end - length:end]``, using backward search."""
        is_indexed = (
            (symbols > 0)
            & (symbols < len(self._counts))
            & (self._counts.take(symbols, mode="clip") > 0)
        )
        unknown_prefix_counts = lengths_to_offsets(~is_indexed)
        can_match = unknown_prefix_counts[ends] == unknown_prefix_counts[ends - lengths]
        bounds = np.stack(
            [np.zeros(len(ends), np.int64), can_match * self._first_rows[-1]]
        )
        active = np.flatnonzero(can_match)
        for step in range(1, lengths.max(initial=0) + 1):
            prev_symbols = symbols[ends[active] - step]
            bounds[:, active] = self._first_rows[prev_symbols] + self._transform.rank(
                prev_symbols, bounds[:, active]
            )
            active = active[
                (bounds[0, active] < bounds[1, active]) & (lengths[active] > step)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            prev_symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[prev_symbols] + ranks
            pending = pending[~is_sampled]
        return positions
