"""Skew-resistant window computations that avoid processing all rows of a key in one task.

A plain window sorts all rows of a key in one task, and a single flow can hold a third of a capture. These helpers
split each key into slices by an integer position (a timestamp or frame number), process the slices in parallel and
exchange only one row per slice across slice boundaries. The results match those of the plain window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, last, lit, sequence

from hopscope.functions.arithmetic import floor_div

SLICE_COLUMN = "_slice"
HISTOGRAM_SLICE_WIDTH = 65_536


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value`` per key, or null for the key's first row.

    ``slice_of`` must be non-decreasing when rows are sorted by ``order``.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = df.withColumn(SLICE_COLUMN, slice_of).withColumns(
        {
            name: lag(value).over(slice_window),
            "_opens_slice": lag(lit(False), default=True).over(slice_window),
            "_last": last(value).over(full_slice_window),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    slice_starts = lagged.filter("_opens_slice").withColumn(
        name, lag("_last").over(key_window)
    )
    return (
        lagged.filter("NOT _opens_slice")
        .unionByName(slice_starts)
        .drop(SLICE_COLUMN, "_opens_slice", "_last")
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_so_far`` (inclusive running sum) and ``<name>_overall`` (total) per key for each measure.

    Rows are ordered by ``slice_of``, then by ``order``. Keys and measures must not be null.
    """
    # A non-nullable slice column stops the join from adding a null filter to one side, so both share their input.
    sliced = df.withColumn(SLICE_COLUMN, coalesce(slice_of, lit(0)))
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            SLICE_COLUMN,
            *(
                coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(all_slices).alias(f"{name}_overall")
                for name in measures
            ),
        )
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(measure).over(slice_window)
        for name, measure in measures.items()
    }
    return (
        sliced.join(slice_offsets, [*keys, SLICE_COLUMN])
        .withColumns(sums)
        .drop(SLICE_COLUMN)
    )


def assign_overlapping_slices(
    df: DataFrame,
    position_col: str,
    width: int,
    ahead: Column | int = 0,
    behind: Column | int = 0,
) -> DataFrame:
    """Assign each row to its slice and replicate it to slices up to ``ahead`` after or ``behind`` before its position.

    A window partitioned by key and ``SLICE_COLUMN`` then includes all neighbours within that range. Replicated rows
    have ``is_copy`` set and must be dropped after the window is applied.
    """
    position = col(position_col)
    slice_ids = sequence(
        floor_div(position - behind, width), floor_div(position + ahead, width)
    )
    return df.withColumn(SLICE_COLUMN, explode(slice_ids)).withColumn(
        "is_copy", col(SLICE_COLUMN) != floor_div(position, width)
    )


def with_lower_median(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: Column
) -> DataFrame:
    """Add ``is_median`` to flag each key's exact median row, using the lower median for even counts.

    ``histogram`` has one row per key and integer ``value``, with ``weight`` as its frequency.
    """
    cumulative = with_running_sums(
        histogram,
        keys,
        [value],
        floor_div(col(value), HISTOGRAM_SLICE_WIDTH),
        {"_seen": weight},
    )
    running_count = col("_seen_so_far")
    total_count = col("_seen_overall")
    is_median = (running_count * 2 >= total_count) & (
        (running_count - weight) * 2 < total_count
    )
    return cumulative.withColumn("is_median", is_median).drop(
        "_seen_so_far", "_seen_overall"
    )
