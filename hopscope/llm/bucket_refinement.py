"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram, and each points to the first row of its bucket. A bucket whose
suffixes share an ``offset``-byte prefix is sorted by the pointers of the suffixes that start ``offset`` bytes later.
Pointers are updated immediately, so later buckets benefit from all earlier refinements.
"""

import numpy as np

Bytes = bytes | memoryview

GRAM_BYTES = 8
SUFFIX_BATCH_SIZE = 2**14


def grams(text: Bytes) -> np.ndarray:
    """Return a view of ``text`` with one integer q-gram per position. Integer order matches lexicographic order."""
    return np.ndarray(max(len(text) - GRAM_BYTES + 1, 0), ">u8", text, strides=1)


def gram_offsets(length: int) -> list[int]:
    """Return the offsets of q-grams that exactly cover a string of ``length`` bytes."""
    return [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]


def sort_suffixes(
    text: Bytes, depth: int, suffixes_at_once: int = SUFFIX_BATCH_SIZE
) -> np.ndarray:
    """Return the suffix array sorted by the first ``depth`` bytes, treating the text as zero-padded at the end."""
    size = len(text)
    suffixes = np.arange(size)
    pointers = np.full(size + depth, -1)

    def refine_buckets(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort whole buckets by key, update their pointers, and return the rows that still share a bucket."""
        order = np.argsort(keys)
        positions = suffixes[rows][order]
        keys = keys[order]
        is_bucket_start = np.ones(len(rows) + 1, bool)
        is_bucket_start[1:-1] = keys[1:] != keys[:-1]
        suffixes[rows], pointers[positions] = positions, np.maximum.accumulate(
            rows * is_bucket_start[:-1]
        )
        return rows[~(is_bucket_start[:-1] & is_bucket_start[1:])]

    tied_rows = refine_buckets(
        np.arange(size), grams(bytes(text) + bytes(GRAM_BYTES - 1)).astype(np.uint64)
    )
    bucket_starts = pointers[suffixes[tied_rows[::suffixes_at_once]]]
    for rows in np.split(tied_rows, np.searchsorted(tied_rows, bucket_starts)):
        offset = GRAM_BYTES
        while len(rows) and offset < depth:
            positions = suffixes[rows]
            rows, offset = (
                refine_buckets(
                    rows,
                    pointers[positions] * (size + 1) + pointers[positions + offset],
                ),
                offset + GRAM_BYTES,
            )
    return suffixes


def find_group_starts(text: Bytes, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Return the suffix array rows where a new ``length``-byte prefix starts. No suffix may be shorter than that."""
    qgrams = grams(text)
    duplicate_rows = np.arange(1, len(suffixes))
    for offset in gram_offsets(length):
        duplicate_rows = duplicate_rows[
            qgrams[suffixes[duplicate_rows] + offset]
            == qgrams[suffixes[duplicate_rows - 1] + offset]
        ]
    return np.delete(np.arange(len(suffixes)), duplicate_rows)
