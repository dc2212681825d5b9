"""Mine hard negatives for contrastive training: rows of another label that score high, but clearly below a positive.

Each positive of an anchor needs the top negatives within a score range, and those ranges overlap. Their upper bounds
split the scores into disjoint buckets (slots), so each negative is a candidate for only one top-k list. Tasks compute
partial top-k lists, which are merged per slot. Each positive then takes its negatives from its own and lower slots.

The search is exact. Anchors and rows are hash-partitioned into blocks, and a task scores one block pair at a time. It
sorts an anchor's scores once for all slots, and searches for positives only among rows with the anchors' labels.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hopscope.llm.batches import concat_ranges
from hopscope.plans.lineage import scratch_table

COMPONENTS_PER_BLOCK = 2**21
SCORE_BATCH_SIZE = 2**20
NO_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1
# Below this limit, integer sums are exact in floating point, where matrix multiplication is much faster.
FLOAT64_EXACT_LIMIT = 2.0**52
# Just below 2 ** 63, with a margin larger than the rounding error of a floating-point sum.
INT64_SAFE_LIMIT = 9.2e18
CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(["anchor", "slot", "vec_id", "score"], pa.int64())
)


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int
) -> np.ndarray:
    """Convert integer lists to a matrix, truncating or padding each to ``width``."""
    lengths = compute.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), width), fill_value)
    if width:
        truncated = (
            compute.list_slice(lists, 0, width) if lengths.max() > width else lists
        )
        matrix[np.arange(width) < lengths[:, None]] = compute.list_flatten(
            truncated
        ).to_numpy()
    return matrix


def _max_list_length(lists: pa.ChunkedArray) -> int:
    return compute.max(compute.list_value_length(lists)).as_py()


def _sort_scores_ascending(
    scores: np.ndarray, is_eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row by score, then column, with ineligible entries first. Return the scores and column indices."""
    index_bits = scores.shape[1].bit_length()
    if max(-int(scores.min()), int(scores.max())) < 2 ** (62 - index_bits):
        # sort is several times faster than argsort, so pack the column index into the low bits.
        keys = np.where(
            is_eligible, scores << index_bits | np.arange(scores.shape[1]), NO_SCORE
        )
        keys.sort(axis=1)
        return keys >> index_bits, keys & (2**index_bits - 1)
    scores = np.where(is_eligible, scores, NO_SCORE)
    columns = np.argsort(scores, axis=1, kind="stable")
    return np.take_along_axis(scores, columns, axis=1), columns


def _select_top_k_in_matrix(
    scores: np.ndarray, is_eligible: np.ndarray, limits: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row, slot and column of the top ``k`` eligible scores per slot, preferring the rightmost on ties.

    Each row's ``limits`` are ascending. A slot covers (lower, upper] between two limits and is keyed by the upper.
    """
    sorted_scores, columns = _sort_scores_ascending(scores, is_eligible)
    bounds = np.array(
        [
            row.searchsorted(row_limits, side="right")
            for row, row_limits in zip(sorted_scores, limits)
        ]
    )
    bounds = np.maximum(bounds, np.count_nonzero(~is_eligible, axis=1, keepdims=True))
    counts = np.minimum(np.diff(bounds), k)
    rows, slots = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), counts.shape[1]
    )
    return (
        rows,
        limits[rows, slots + 1],
        columns[rows, concat_ranges((bounds[:, 1:] - counts).ravel(), counts.ravel())],
    )


def _inner_products(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray | bool]:
    """Return the exact inner products of all row pairs, and a mask of those guaranteed to fit in int64."""
    fits_int64 = (
        left.dtype == float
        or np.abs(left, dtype=float) @ np.abs(right.T, dtype=float) < INT64_SAFE_LIMIT
    )
    return (left @ right.T).astype(np.int64), fits_int64


def _score_block_pair(
    anchors: pa.Table, rows: pa.Table, same_label: bool, k: int
) -> Iterator[pa.Table]:
    """Yield one block's top ``k`` rows for each slot of an anchor block, excluding rows with the anchor's id."""
    label_codes = (
        compute.index_in(side["label"], rows["label"].unique()).fill_null(-1)
        for side in (anchors, rows)
    )
    anchors, rows = [
        side.append_column("code", codes)
        for side, codes in zip((anchors, rows), label_codes)
    ]
    sort_keys = [("code", "ascending")] * same_label + [("vec_id", "descending")]
    anchors, rows = anchors.sort_by("code"), rows.sort_by(
        sort_keys, null_placement="at_start"
    )
    width = min(_max_list_length(anchors["vector"]), _max_list_length(rows["vector"]))
    left, right = (
        _to_padded_matrix(side["vector"], width, 0) for side in (anchors, rows)
    )
    if (
        np.prod([compute.max(side["square"]).as_py() for side in (anchors, rows)])
        < FLOAT64_EXACT_LIMIT**2
    ):
        left = left.astype(float)
        right = right.astype(float)
    anchor_labels, labels = (side["code"].to_numpy() for side in (anchors, rows))
    anchor_ids, ids = (
        compute.index_in(side["vec_id"], rows["vec_id"].unique())
        .fill_null(-1)
        .to_numpy()
        for side in (anchors, rows)
    )
    limits = _to_padded_matrix(
        anchors["limits"], _max_list_length(anchors["limits"]), HIGHEST_SCORE
    )
    batch_size = max(SCORE_BATCH_SIZE // len(rows), 1)
    for batch in (
        slice(offset, offset + batch_size)
        for offset in range(0, len(anchors), batch_size)
    ):
        start, stop = (
            labels.searchsorted([anchor_labels[batch][0], anchor_labels[batch][-1] + 1])
            if same_label
            else (0, None)
        )
        if start == stop:
            continue
        scores, fits_int64 = _inner_products(left[batch], right[start:stop])
        ids_differ = anchor_ids[batch, None] != ids[start:stop]
        labels_match = anchor_labels[batch, None] == labels[start:stop]
        anchor_idx, slots, match_idx = _select_top_k_in_matrix(
            scores,
            fits_int64 & ids_differ & (labels_match == same_label),
            limits[batch],
            k,
        )
        anchor_keys = anchors["anchor"][batch].take(anchor_idx)
        match_ids = rows["vec_id"].take(start + match_idx)
        yield pa.table(
            [anchor_keys, slots, match_ids, scores[anchor_idx, match_idx]],
            CANDIDATE_SCHEMA,
        )


def _find_top_k_per_slot(
    anchors_df: DataFrame,
    vectors_df: DataFrame,
    block_counts: tuple[int, int],
    k: int,
    *,
    same_label: bool
) -> DataFrame:
    """Return the top ``k`` rows per ``anchor`` and ``slot`` over all block pairs, given each side's block count.

    An anchor's ``limits`` bound its slots. ``same_label`` selects rows with its label or rows with any other label.
    """

    def replicate_blocks(
        df: DataFrame, key: str, num_blocks: int, num_other_blocks: int
    ) -> DataFrame:
        other_block = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references in the cogroup.
        return df.toDF(*df.columns).withColumns(
            {"own": pmod(F.hash(key), lit(num_blocks)), "other": other_block}
        )

    def score_cogroup(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        tables = (
            _score_block_pair(anchor_block, row_block, same_label, k)
            if len(anchor_block) and len(row_block)
            else []
        )
        return pa.concat_tables([CANDIDATE_SCHEMA.empty_table(), *tables])

    grouped_anchors = replicate_blocks(anchors_df, "anchor", *block_counts).groupBy(
        "own", "other"
    )
    cogrouped = grouped_anchors.cogroup(
        replicate_blocks(vectors_df, "row", *block_counts[::-1]).groupBy("other", "own")
    )
    rank_window = Window.partitionBy("anchor", "slot").orderBy(
        desc("score"), asc_nulls_last("vec_id")
    )
    ranked_df = cogrouped.applyInArrow(
        score_cogroup, from_arrow_schema(CANDIDATE_SCHEMA)
    ).withColumn("place", row_number().over(rank_window))
    return ranked_df.where(col("place") <= k)


def _quantise_embeddings(
    embeddings_df: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Return the valid rows with a row id, an integer ``vector`` and a bound on its squared norm (``square``)."""
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    squared_norm_bound = aggregate(
        "vector", lit(0.0), lambda acc, component: acc + (F.abs(component) + 1) ** 2
    )
    return scratch_table(
        embeddings_df.select(
            col("vec_id").cast("long"),
            "label",
            is_anchor.alias("is_anchor"),
            scaled.alias("vector"),
        )
        .withColumn("square", squared_norm_bound)
        .where(
            col("label").isNotNull()
            & forall("vector", lambda x: F.abs(x) < INT64_SAFE_LIMIT)
        )
        .withColumns(
            {
                "vector": transform("vector", lambda x: floor(x)),
                "row": monotonically_increasing_id(),
            }
        )
    )


def _floor_percent(score: Column, percent: int) -> Column:
    hundredths = score.cast("decimal(20,0)") * percent
    return ((hundredths - pmod(hundredths, lit(100))) / 100).cast("long")


def _merge_slot_candidates(
    score_ranges_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    """Merge the top ``k`` candidates from each range's slot and lower slots, dropping those below its lower bound."""
    lower_slots_window = (
        Window.partitionBy("anchor")
        .orderBy(desc("slot"))
        .rowsBetween(0, Window.unboundedFollowing)
    )
    candidate = when(col("place").isNotNull(), struct("place", "vec_id", "score"))
    merged_df = (
        candidates_df.unionByName(
            score_ranges_df.select("anchor", "slot"), allowMissingColumns=True
        )
        .repartition("anchor")
        .groupBy("anchor", "slot")
        .agg(sort_array(collect_list(candidate)).alias("best"))
        .withColumn(
            "best",
            F.slice(flatten(collect_list("best").over(lower_slots_window)), 1, k),
        )
    )
    return (
        score_ranges_df.join(merged_df, ["anchor", "slot"])
        .select("*", posexplode("best").alias("index", "negative"))
        .where(col("negative.score") >= col("lower"))
        .select(
            "anchor_id",
            col("vec_id").alias("positive_id"),
            (col("index") + 1).alias("rank"),
            col("negative.vec_id").alias("negative_id"),
            col("score").alias("positive_score"),
            col("negative.score").alias("negative_score"),
        )
    )


def mine_hard_negatives(
    embeddings_df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: float = 256,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Build training triplets for the anchor rows of ``embeddings_df`` (``vec_id``, ``embedding``, ``label``).

    Components are multiplied by ``scale`` and rounded down, and a score is the exact inner product with the anchor.
    Rows rank by descending score, then ascending id. An anchor's ``positives`` are the top other rows with its
    label. Each gets the top ``negatives`` rows with other labels whose score is within ``percent_range`` of its
    own, inclusive; a positive that scores below 0 gets none. Returns ``anchor_id``, ``positive_id``, ``rank``
    (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is excluded if its label or vector is null, or if a component is null, non-finite or overflows int64. A
    pair is excluded if its sum of products could overflow. Shorter vectors are zero-padded. Duplicate rows count
    separately, rows with the anchor's id never match it, and null is treated as an id that sorts last.
    ``block_components`` does not affect the result.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    min_percent, max_percent = percent_range
    if min(positives, negatives) < 1 or not 0 <= min_percent < max_percent <= 100:
        raise ValueError(
            "positives and negatives must be 1 or more, and percent_range must rise within 0 to 100"
        )
    vectors_df = _quantise_embeddings(embeddings_df, is_anchor, scale)
    row_size = size("vector") + len(vectors_df.columns)
    total_sizes = (
        vectors_df.agg(F.sum(when(col("is_anchor"), row_size)), F.sum(row_size))
        .fillna(1)
        .first()
    )
    anchor_blocks, row_blocks = (
        ceil(components / block_components) for components in total_sizes
    )
    block_counts = anchor_blocks, max(
        row_blocks,
        ceil(vectors_df.sparkSession.sparkContext.defaultParallelism / anchor_blocks),
    )

    anchors_df = vectors_df.where("is_anchor").withColumnRenamed("row", "anchor")
    score_bounds = {
        "slot": _floor_percent(col("score"), max_percent),
        "lower": -_floor_percent(-col("score"), min_percent),
    }
    full_range = array(lit(NO_SCORE), lit(HIGHEST_SCORE))
    score_ranges_df = scratch_table(
        _find_top_k_per_slot(
            anchors_df.withColumn("limits", full_range),
            vectors_df,
            block_counts,
            positives,
            same_label=True,
        )
        .withColumns(score_bounds)
        .where("lower <= slot")
        .join(anchors_df.select("anchor", col("vec_id").alias("anchor_id")), "anchor")
    )
    limits = array_prepend(sort_array(collect_set("slot")), F.min("lower") - 1)
    queries_df = anchors_df.join(
        score_ranges_df.groupBy("anchor").agg(limits.alias("limits")), "anchor"
    )
    return _merge_slot_candidates(
        score_ranges_df,
        _find_top_k_per_slot(
            queries_df, vectors_df, block_counts, negatives, same_label=False
        ),
        negatives,
    )
