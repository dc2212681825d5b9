"""Bounded samples of labelled rows, for fitting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct

TOP_K_MARGIN_ROWS = 100


def sample_by_lowest_hash(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Deterministically sample the ``max_rows`` distinct rows with the lowest 64-bit ``row_hash``, sorted by hash.

    A plain top-k would send that many rows from every partition to a single one. Hashes are uniform, so a distinct
    count gives a hash cutoff that keeps about twice the sample size, and only those rows are shuffled.
    """
    distinct_count = df.agg(approx_count_distinct(row_hash)).first()[0]
    hash_cutoff = (
        min(
            2**64 * (2 * max_rows + TOP_K_MARGIN_ROWS) // max(distinct_count, 1),
            2**64 - 1,
        )
        - 2**63
    )
    return (
        df.filter(row_hash <= hash_cutoff)
        .distinct()
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )
