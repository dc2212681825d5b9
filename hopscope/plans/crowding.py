"""Size and skew checks that choose between equivalent query plans."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_KEY_MIN_ROWS = 10_000
MAX_HOT_KEYS = 1_000
MIN_SAMPLE_HITS = 20
BROADCAST_ROWS = 500_000
NUM_SALTS = 1_024
# This many packets take about 300 MB in a sort or a hash table.
ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(row_count: int) -> int:
    """Estimate how many partitions ``row_count`` rows need for each partition to fit in memory.

    Spark sizes partitions by compressed bytes, but a packet is over ten times larger in memory.
    """
    return max(ceil(row_count / ROWS_PER_TASK), 1)


def repartition_if_large(
    df: DataFrame, max_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition ``df`` by ``keys`` if a step holding up to ``max_rows`` rows would not fit in one task."""
    num_partitions = estimate_num_partitions(max_rows)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(max(num_partitions, parallelism), *keys)
        if num_partitions > 1
        else df
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is small enough; otherwise leave it to a shuffle join."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> Column | None:
    """Return a predicate matching keys with roughly ``min_rows`` rows or more, or None if there are none.

    Runs one job over a sample so that only hot keys incur the cost of being split across tasks. The sample never
    affects query results. Any key outside the top ``MAX_HOT_KEYS`` holds less than 0.1% of the rows.
    """
    fraction = min(1.0, MIN_SAMPLE_HITS / min_rows)
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(col("count") >= min_rows * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def make_lookup_joiner(
    df: DataFrame, key: str, most_keys: int, spread_by: str
) -> Callable[..., DataFrame]:
    """Return a function ``(lookup, how)`` that joins ``df`` to a lookup table.

    The lookup table must be unique on ``key`` and have at most ``most_keys`` rows. A small table is broadcast. For a
    larger one, hot keys are salted by the hash of column ``spread_by`` and their lookup rows are replicated per salt.
    """
    is_hot_key = None if most_keys <= BROADCAST_ROWS else detect_hot_keys(df, [key])

    def join_lookup(lookup: DataFrame, how: str = "inner") -> DataFrame:
        if is_hot_key is None:
            return df.join(broadcast_if_small(lookup, most_keys), key, how)
        salt_count = when(is_hot_key, NUM_SALTS).otherwise(1)
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        salted = df.withColumn("_salt", pmod(F.hash(spread_by), salt_count))
        return salted.join(replicated, [key, "_salt"], how).drop("_salt")

    return join_lookup


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    most_keys: int,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a single lookup table using :func:`make_lookup_joiner`."""
    return make_lookup_joiner(df, key, most_keys, spread_by)(lookup, how)
