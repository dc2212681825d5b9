"""Detect and collapse periodic runs (tandem repeats), which are typical of spam and looping text generators.

A run of period q matches itself shifted by q for at least q words. That overlap contains a full aligned block of a
quarter to a half of its length, so the block recurs q words later. Each dyadic block is therefore looked up in an
:mod:`~hopscope.llm.internal_matching` index to find its occurrences in the following window. These form a few
arithmetic progressions whose terms give the candidate periods, and each candidate is extended in both directions.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame

from hopscope.llm.batches import (
    lengths_to_offsets,
    map_texts,
    concat_ranges,
    split_words,
)
from hopscope.llm.internal_matching import SequenceIndex

MIN_RUN_LENGTH = 12
SHARD_BYTES = 2**20
PERIODIC_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _iter_run_candidates(
    index: SequenceIndex, shortest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield block starts and candidate periods such that every run contains one of the blocks and its shifted copy."""
    min_overlap = (shortest + 1) // 2
    levels = range((min_overlap + 1).bit_length() - 2, len(index.names))
    if not levels:
        return
    blocks, ranges = zip(*map(index.repeated_blocks, levels))
    sizes = np.repeat(1 << np.array(levels), [*map(len, blocks)])
    blocks, ranges = np.concatenate(blocks), np.concatenate(ranges, axis=1)
    # An overlap of 4 * size - 1 would contain a block from the next level.
    first_pos, limits = blocks, np.minimum(blocks + 4 * sizes - 2, index.size - 1)
    for progression in count():
        next_pos = index.positions.after(ranges, first_pos)
        steps = next_pos - first_pos
        n_terms = np.ones(len(blocks), np.int64)
        in_window = next_pos <= limits
        last_pos = (next_pos - sizes)[in_window] + index.agreement_from(
            first_pos[in_window], next_pos[in_window]
        )
        n_terms[in_window] += (
            np.minimum(last_pos, limits[in_window]) - first_pos[in_window]
        ) // steps[in_window]
        if progression:
            idx = np.repeat(np.arange(len(blocks)), n_terms)
            yield blocks[idx], (first_pos - blocks)[idx] + steps[idx] * concat_ranges(
                np.zeros_like(n_terms), n_terms
            )
        else:
            # The first progression starts at the block itself. Multiples of its step would find the same run again.
            yield blocks[in_window], steps[in_window]
        next_pos[in_window] = index.positions.after(
            ranges[:, in_window], (first_pos + (n_terms - 1) * steps)[in_window]
        )
        remaining = np.flatnonzero(next_pos <= limits)
        if not len(remaining):
            return
        blocks, sizes, limits, first_pos, ranges = (
            arr[..., remaining] for arr in (blocks, sizes, limits, next_pos, ranges)
        )


def find_runs(symbols: np.ndarray, shortest: int = MIN_RUN_LENGTH) -> np.ndarray:
    """Return the starts, lengths and periods of all runs in non-negative ``symbols``, sorted by start, then period."""
    index = SequenceIndex(np.append(symbols, -1))
    run_batches = [np.empty((3, 0), np.int64)]
    for blocks, periods in _iter_run_candidates(index, shortest):
        left_lengths = index.agreement_before(blocks, blocks + periods)
        lengths = (
            left_lengths + periods + index.agreement_from(blocks, blocks + periods)
        )
        run_batches.append(
            np.stack([blocks - left_lengths, lengths, periods])[
                :, lengths >= np.maximum(2 * periods, shortest)
            ]
        )
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.argsort(runs[2])]
    # A run can also match at a multiple of its period. Deduplicate by start and length, keeping the smallest period.
    runs = runs[:, np.unique(runs[0] * index.size + runs[1], return_index=True)[1]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _search_shard(
    texts: list[bytes], shortest: int
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    words = split_words(texts, lower=False)
    encoded = words.values.dictionary_encode()
    n_words = np.diff(words.borders)
    # Give each text a disjoint symbol range to prevent matches across texts.
    symbol_offsets = np.repeat(np.arange(len(texts)) * len(encoded.dictionary), n_words)
    starts, lengths, periods = find_runs(
        symbol_offsets + encoded.indices.to_numpy(), shortest
    )

    run_offsets = np.searchsorted(starts, words.borders)
    fields = [
        starts - np.repeat(words.borders[:-1], np.diff(run_offsets)),
        lengths,
        periods,
    ]
    runs = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )
    start_counts, end_counts = (
        np.bincount(starts + offsets, minlength=len(encoded) + 1)
        for offsets in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    retained_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[words.borders], words.values.filter(keep_mask)
    )
    collapsed = compute.binary_join(retained_words, pa.scalar(b" ", pa.large_binary()))
    return n_words, runs, collapsed.cast(pa.binary()).view(pa.string())


def find_periodic_runs(
    docs: DataFrame, shortest: int = MIN_RUN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text. Words are split on ASCII whitespace.

    A run is a span of at least ``shortest`` words that covers its smallest ``period`` at least twice and cannot be
    extended in either direction. Runs are sorted by ``start`` (a zero-based word index), then by period. The
    collapsed text drops every word after the first period of each run and joins the rest with spaces.

    A null or empty text has no words and collapses to an empty string. A text is never split across shards.
    Rows are processed independently, so null and duplicate ids pass through. No shuffle is required.
    Extra columns are ignored regardless of their names, and empty input produces empty output.
    """
    if shortest < 2:
        raise ValueError("a run has at least two words")
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: _search_shard(texts, shortest),
        PERIODIC_RUNS_SCHEMA,
        shard_bytes,
    )
