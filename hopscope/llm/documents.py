"""Join keep/drop decisions back to document rows.

``doc_id`` may be null or non-unique, so rows are identified by a composite key of the id and a hash of the text.
Rows with the same key are treated as duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from hopscope.plans.crowding import broadcast_if_small
from hopscope.plans.lineage import scratch_table

ROW_KEY = ("doc_id", "text_hash")


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def select_keyed_texts(
    docs: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, the ``passthrough_columns`` and a non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("text_hash"),
        *passthrough_columns,
        text_or_empty().alias("text"),
    )


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    hash_matches = xxhash64(text_or_empty(docs["text"])) == keys["text_hash"]
    return docs.join(
        broadcast_if_small(keys, keys.count()),
        docs["doc_id"].eqNullSafe(keys["doc_id"]) & hash_matches,
        how,
    )


def drop_rejected_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` that have any decision with ``kept`` set to false, preserving all columns."""
    return _join_on_row_key(
        docs,
        scratch_table(decisions_df.filter("NOT kept").select(*ROW_KEY).distinct()),
        "left_anti",
    )


def filter_and_deduplicate(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key marked ``kept``, preserving all columns. Every row must have a decision."""
    rejected_or_duplicate_keys = scratch_table(
        decisions_df.groupBy(*ROW_KEY)
        .agg(bool_or("kept").alias("kept"), count("*").alias("repeats"))
        .filter("NOT kept OR repeats > 1")
    )
    unique_df = _join_on_row_key(docs, rejected_or_duplicate_keys, "left_anti")
    duplicate_keys = rejected_or_duplicate_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_df
    first_row = min_by(struct("*"), to_json(struct("*"))).alias("row")
    deduplicated_df = (
        _join_on_row_key(docs, duplicate_keys, "left_semi")
        .groupBy("doc_id", xxhash64(text_or_empty()))
        .agg(first_row)
    )
    return unique_df.union(deduplicated_df.select("row.*"))
