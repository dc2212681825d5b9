"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and a range join over their bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments' bit counts. Flipping
one bit moves the point one step, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. Points are bucketed into several grids, chosen so that any two within range share a cell in
at least one. Candidate pairs within a cell are filtered by Manhattan distance and then verified by Hamming distance.
There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hopscope.llm.batches import map_texts
from hopscope.llm.documents import ROW_KEY, filter_and_deduplicate, select_keyed_texts
from hopscope.plans.crowding import broadcast_if_small, lookup_join
from hopscope.plans.graphs import connected_components
from hopscope.plans.lineage import scratch_table

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**16 - 1
# More and finer grids are used until the expected number of random cell collisions per point is at most this.
TARGET_CELL_COLLISIONS = 16
MAX_GRIDS = 128


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return int(np.packbits(2 * bit_counts > shingle_count).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint``.

    A-Z is lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than
    half of the shingles, counting duplicates. A text with fewer than ``shingle_words`` words is a single shingle;
    a blank or null text has fingerprint zero.
    """
    return map_texts(
        select_keyed_texts(docs),
        lambda texts: [[_compute_simhash(text, shingle_words) for text in texts]],
        "fingerprint long",
    )


def embedding(fingerprint: Column, segment_bits: int) -> Column:
    """Map a fingerprint to a point by replacing each segment with its unary-encoded bit count.

    The Manhattan distance between two such points is the bit count of their XOR.
    """

    def encode_segment(offset: int) -> Column:
        count = bit_count(
            shiftrightunsigned(fingerprint, offset).bitwiseAND(2**segment_bits - 1)
        )
        return shiftleft(
            call_function("shiftleft", lit(1).cast("long"), count) - 1, offset
        )

    return reduce(
        lambda left, right: left.bitwiseOR(right),
        map(encode_segment, range(0, FINGERPRINT_BITS, segment_bits)),
    )


def build_grid_masks(
    point_count: int, max_distance: int, segment_bits: int
) -> list[int]:
    """Build one bitmask per grid, selecting the axes on which points must match to share a cell.

    Axes are assigned to groups round-robin. Points within range differ in at most ``max_distance`` groups, and for
    every combination of that many groups there is a grid that ignores them.
    """
    axis_masks = [
        (2**segment_bits - 1) << offset
        for offset in range(0, FINGERPRINT_BITS, segment_bits)
    ]
    axis_match_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for group_count in range(max_distance + 1, len(axis_masks) + 1):
        expected_collisions = point_count * axis_match_prob ** (
            len(axis_masks) * (1 - max_distance / group_count)
        )
        if (
            expected_collisions <= TARGET_CELL_COLLISIONS
            or comb(group_count + 1, max_distance) > MAX_GRIDS
        ):
            break
    group_masks = [sum(axis_masks[start::group_count]) for start in range(group_count)]
    masks = [
        sum(subset) for subset in combinations(group_masks, group_count - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(points: DataFrame, masks: list[int], cell_limit: int) -> DataFrame:
    """Assign points to tiles, one per grid cell. Oversized cells are split into slices, with a tile per slice pair."""
    exploded = points.select(
        "*", explode(array(*(lit(mask).cast("long") for mask in masks))).alias("mask")
    )
    # Cells whose hashes collide are searched together, which adds comparisons but loses no matches.
    cells = exploded.select(
        "fingerprint", "point", xxhash64("mask", expr("point & mask")).alias("cell")
    )
    slice_count = ceil(F.count("*") / cell_limit).alias("slices")
    hot_cells = scratch_table(
        cells.groupBy("cell").agg(slice_count).filter("slices > 1")
    )
    sliced = cells.join(
        broadcast_if_small(hot_cells, hot_cells.count()), "cell", "left"
    ).fillna({"slices": 1})
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    return sliced.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    ).select(
        xxhash64("cell", least(slice_id, "other"), greatest(slice_id, "other")).alias(
            "tile"
        ),
        "point",
        "fingerprint",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield column arrays from batches sorted by tile, rebatched so that no tile spans two batches."""
    remainder = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        columns = np.hstack(
            [remainder, [column.to_numpy() for column in batch.columns]]
        )
        complete_tiles, remainder = np.hsplit(
            columns, [np.searchsorted(columns[0], columns[0, -1])]
        )
        yield complete_tiles
    yield remainder


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each row pair in place. ``roots`` maps each row to the lowest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _compute_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's matches, preserving connectivity with fewer edges than rows."""
    for tile, point, fingerprint in _rebatch_by_tile(batches):
        point = point.view(np.uint64)
        bits = fingerprint.view(np.uint64)
        row_indices = np.arange(len(tile))
        roots = row_indices.copy()
        remaining_in_tile = np.searchsorted(tile, tile, side="right") - row_indices - 1
        active = row_indices
        for step in range(1, remaining_in_tile.max(initial=0) + 1):
            active = active[remaining_in_tile[active] >= step]
            candidates = active[
                np.bitwise_count(point[active] ^ point[active + step]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + step])
                <= max_distance
            ]
            _union_sets(roots, matches, matches + step)
        is_non_root = roots != row_indices
        yield pa.record_batch(
            {
                "node": fingerprint[is_non_root],
                "neighbour": fingerprint[roots[is_non_root]],
            }
        )


def find_fingerprint_components(
    unique_fingerprints: DataFrame,
    max_distance: int = 3,
    segment_bits: int = 2,
    cell_limit: int = 1_024,
) -> DataFrame:
    """Map each distinct ``fingerprint`` that has a near-duplicate to its connected component's ``leader``.

    Shorter segments are more selective. ``cell_limit`` bounds the work per tile. Neither setting changes the
    components.
    """
    if (
        segment_bits not in (1, 2, 4, 8, 16)
        or not 0 <= max_distance < FINGERPRINT_BITS // segment_bits
    ):
        raise ValueError(
            "segments must have 1, 2, 4, 8 or 16 bits, and there must be more of them than max_distance"
        )
    points = unique_fingerprints.select(
        "fingerprint", embedding(col("fingerprint"), segment_bits).alias("point")
    )
    edges = (
        _assign_tiles(
            points,
            build_grid_masks(unique_fingerprints.count(), max_distance, segment_bits),
            cell_limit,
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_compute_spanning_edges, max_distance=max_distance),
            "node long, neighbour long",
        )
    )
    components = connected_components(
        edges.select(*(col(col_name).cast("string") for col_name in edges.columns))
    )
    return components.select(
        col("node").cast("long").alias("fingerprint"), col("leader").cast("long")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group rows into connected components, linking :func:`fingerprints` within Hamming distance ``max_distance``.

    Returns, for every row, ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id),
    ``component_size``, ``kept`` and ``text_hash``. The row with the smallest id is kept, with null ids last and
    ties broken by ``text_hash``. Duplicate rows are all counted and get the same result. Null and blank texts have
    fingerprint zero and are matched like any other. Texts are fingerprinted without truncation.
    Extra columns are ignored regardless of name, and empty input gives empty output.
    """
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *ROW_KEY)
    fingerprinted = scratch_table(fingerprints(docs, shingle_words))
    fingerprint_groups = scratch_table(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )
    duplicates = scratch_table(
        fingerprint_groups.join(
            find_fingerprint_components(fingerprint_groups, max_distance),
            "fingerprint",
            "left",
        )
        .filter("leader IS NOT NULL OR size > 1")
        .withColumn("leader", coalesce("leader", "fingerprint"))
    )
    duplicate_count = duplicates.count()
    components = duplicates.groupBy("leader").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    component_lookup = lookup_join(
        duplicates.select("fingerprint", "leader"),
        components,
        "leader",
        duplicate_count,
        "fingerprint",
    )
    canonical_key = coalesce("first", sort_key)
    return lookup_join(
        fingerprinted,
        component_lookup,
        "fingerprint",
        duplicate_count,
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        (canonical_key == sort_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`find_near_duplicates` group, preserving all columns."""
    return filter_and_deduplicate(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
