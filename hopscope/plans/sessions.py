"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Events are pre-aggregated into time cells (fixed buckets) no wider than the gap threshold. A cell cannot cross a
session boundary, so the window runs over cells instead of events, with at most one row per key and gap interval.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from hopscope.functions.arithmetic import floor_div


def time_cell_index(gap_us: int) -> Column:
    """Return the cell index for timestamp ``us``. Timestamps in the same cell are at most ``gap_us`` apart."""
    return floor_div(col("us"), gap_us + 1).alias("cell")


def aggregate_time_cells(
    events: DataFrame, keys: Sequence[str], gap_us: int, *measures: Column
) -> DataFrame:
    """Aggregate events into one span (``start_us``, ``end_us``) per key and cell, with the given ``measures``."""
    bounds = F.min("us").alias("start_us"), F.max("us").alias("end_us")
    return events.groupBy(time_cell_index(gap_us), *keys).agg(*bounds, *measures)


def with_session_number(
    spans: DataFrame,
    keys: Sequence[str],
    gap_us: Column | int,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``session``, numbered from 1 per key in time order, and ``opens``, which flags each session's first span.

    Spans may overlap. The ``ties`` columns break ties between spans with the same start time.
    """
    key_window = Window.partitionBy(*keys).orderBy("start_us", *ties)
    idle_us = col("start_us") - F.max("end_us").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_number = count_if("opens").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return spans.withColumn("opens", coalesce(idle_us > gap_us, lit(True))).withColumn(
        "session", session_number
    )


def span_bounds() -> list[Column]:
    """Return aggregate expressions for the earliest ``start_us`` and latest ``end_us`` of a group of spans."""
    return [F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us")]


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_us: Column | int, *measures: Column
) -> DataFrame:
    """Merge spans into one row per key and ``session``, with ``start_us``, ``end_us`` and the given ``measures``."""
    return (
        with_session_number(spans, keys, gap_us)
        .groupBy(*keys, "session")
        .agg(*span_bounds(), *measures)
    )
