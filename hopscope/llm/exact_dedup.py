"""Exact deduplication using three-stage aggregation: per batch, per digest and salt, and across salts.

The digest is only a partition key. Every stage groups by the full text, so hash collisions can never merge different
texts. Only hot keys are salted; all other texts are fully aggregated after the second stage and are shuffled only
once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    first,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sha2,
    size,
    struct,
    when,
)

from hopscope.llm.batches import lengths_to_offsets, chunks, map_batches
from hopscope.llm.documents import ROW_KEY, filter_and_deduplicate, select_keyed_texts
from hopscope.plans.crowding import broadcast_if_small, detect_hot_keys
from hopscope.plans.lineage import scratch_table

NUM_SALTS = 1_024
LOCAL_CHUNK_BYTES = 16 * 2**20
LOCAL_GROUPS_SCHEMA = (
    "doc_id long, text_hash long, length int, text string, origin int,"
    " members array<struct<doc_id: long, text_hash: long>>"
)


def without_white_space(text: Column) -> Column:
    """Remove all spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return sha2(text, 256)


def _combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each chunk to the top-ranked row per text, with all the group's row keys in rank order."""
    partition_id = TaskContext.get().partitionId()
    sort_keys = [
        ("group", "ascending"),
        ("length", "descending"),
        *((name, "ascending") for name in ROW_KEY),
    ]
    for chunk in chunks(batches, LOCAL_CHUNK_BYTES):
        texts = chunk["text"].dictionary_encode()
        rows = chunk.drop_columns("text").append_column("group", texts.indices)
        rows = rows.take(compute.sort_indices(rows, sort_keys)).drop_columns("group")
        offsets = lengths_to_offsets(np.bincount(texts.indices))
        members = pa.ListArray.from_arrays(
            offsets, rows.select(ROW_KEY).to_struct_array()
        )
        yield (
            rows.take(offsets[:-1])
            .append_column("text", texts.dictionary)
            .append_column(
                "origin", pa.array(np.full(len(members), partition_id, np.int32))
            )
            .append_column("members", members)
        )


def _merge_duplicate_groups(groups_df: DataFrame, *partition_keys: str) -> DataFrame:
    """Add the canonical row's key (``winner``), total ``group_size`` and a ``won`` flag per partition key and text."""
    rank_window = Window.partitionBy(*partition_keys, "text").orderBy(
        desc("length"), asc_nulls_last("doc_id"), "text_hash", "origin"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups_df.withColumns(
        {
            "winner": first(struct(*ROW_KEY)).over(full_window),
            "group_size": F.sum("group_size").over(full_window),
            "won": row_number().over(rank_window) == 1,
        }
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
    crowded_rows: int = 1_000,
) -> DataFrame:
    """Group rows whose texts are identical after ``normalise`` and select one canonical row per group.

    For each row, returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the normalised text's ``digest`` and
    ``text_hash``. Keeps the row with the longest original text in code points, breaking ties by smallest id, nulls
    last. Null text is treated as empty. Duplicate rows are all counted, and at most one is kept. Texts are always
    compared in full. Texts with roughly ``crowded_rows`` or more copies are salted, which does not affect the result.
    Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    normalised_df = select_keyed_texts(docs).select(
        *ROW_KEY, length("text").alias("length"), normalise(col("text")).alias("text")
    )
    is_hot_key = detect_hot_keys(normalised_df, ["text"], crowded_rows)
    # Salt by input partition so that a row gets the same salt when a task is retried with different batch boundaries.
    salt = when(
        lit(False) if is_hot_key is None else is_hot_key, col("origin") % NUM_SALTS
    )
    local_groups_df = map_batches(
        normalised_df, _combine_locally, LOCAL_GROUPS_SCHEMA
    ).withColumns(
        {"digest": digest(col("text")), "salt": salt, "group_size": size("members")}
    )
    needs_final_merge = col("won") & col("salt").isNotNull()
    # Spark prunes constants from window keys but not from repartition keys, so a constant salt would add a shuffle.
    partition_keys = ["digest"] if is_hot_key is None else ["digest", "salt"]
    salted_df = scratch_table(
        _merge_duplicate_groups(
            local_groups_df.repartition(*partition_keys), *partition_keys
        )
        .withColumn("text", when(needs_final_merge, col("text")))
        .withColumnRenamed("winner", "salt_winner")
    )
    candidates_df = salted_df.filter(needs_final_merge)
    join_keys = ["digest", "salt", "salt_winner"]
    merged_df = _merge_duplicate_groups(candidates_df, "digest").select(
        *join_keys, struct("winner", "group_size", "won").alias("final")
    )
    return (
        salted_df.join(
            broadcast_if_small(merged_df, candidates_df.count()), join_keys, "left"
        )
        .select("*", posexplode("members").alias("place", "member"))
        .select(
            "member.doc_id",
            coalesce("final.winner", "salt_winner")["doc_id"].alias("keep_id"),
            coalesce("final.group_size", "group_size").alias("group_size"),
            ((col("place") == 0) & col("won") & coalesce("final.won", lit(True))).alias(
                "kept"
            ),
            "digest",
            "member.text_hash",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Deduplicate ``docs`` using :func:`find_exact_duplicates`, preserving all columns."""
    return filter_and_deduplicate(docs, find_exact_duplicates(docs, normalise))
