"""Incrementally maintain the flowlet count as files change. Cost scales with the change, not the full history.

Each flow is binned into time cells shorter than the flowlet gap, so only a cell's first and last timestamps are needed.
Whether a flowlet starts in a cell depends on only a few preceding cells, and a changed cell affects equally few
following ones. The delta in the total count therefore equals the delta within the neighborhood of the changed cells.
A cell on the neighborhood's boundary may falsely appear to start a flowlet, but it does so both before and after the
change, so the error cancels out.
"""

from functools import partial, reduce
from math import floor
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    lit,
    rint,
    when,
    width_bucket,
)
from pyspark.sql.types import StructType

from hopscope.functions.packets import in_flow, is_outbound
from hopscope.operators.flowlets import GAP_SECONDS, flowlet_count
from hopscope.plans.lineage import scratch_table
from hopscope.plans.shaping import force_shuffle_join, run_concurrently
from hopscope.schemas import DOUBLE, FLOW_KEY, PACKET_SCHEMA, build_schema
from hopscope.streaming.upserts import UpsertTable

CELLS_PER_SECOND = 32
# Cells further apart than this are separated by more than the flowlet gap.
NEIGHBOR_RADIUS_CELLS = floor(GAP_SECONDS * CELLS_PER_SECOND) + 1
# A cell's neighborhood spans at most two blocks of this width.
CELLS_PER_BLOCK = 4 * NEIGHBOR_RADIUS_CELLS
MAX_CELL_RANGES = 32
CELL_KEY = ("cell", *FLOW_KEY, "capture_file")
CELL_SCHEMA = StructType(
    [
        *build_schema(cell=DOUBLE, first_ts=DOUBLE, last_ts=DOUBLE),
        *(PACKET_SCHEMA[name] for name in CELL_KEY[1:]),
    ]
)


def _aggregate_changed_cells(changes_df: DataFrame) -> DataFrame:
    added_timestamp = when(col("is_added"), col("timestamp_seconds"))
    return (
        changes_df.filter(is_outbound() & in_flow())
        .withColumn("cell", rint(col("timestamp_seconds") * CELLS_PER_SECOND))
        .groupBy(*CELL_KEY)
        .agg(
            F.min(added_timestamp).alias("first_ts"),
            F.max(added_timestamp).alias("last_ts"),
            (~bool_or("is_added")).alias("removed"),
        )
    )


def _count_flowlets(cells_df: DataFrame) -> DataFrame:
    synthetic_packet_exprs = (
        "'out' AS capture_direction",
        "explode(array(first_ts, last_ts)) AS timestamp_seconds",
    )
    return flowlet_count(cells_df.selectExpr(*FLOW_KEY, *synthetic_packet_exprs))


def _get_block_index(cell_offset: int = 0) -> Column:
    return rint((col("cell") + cell_offset) / CELLS_PER_BLOCK)


def _build_neighbor_filter(changed_cells_df: DataFrame) -> Column:
    """Build a predicate covering the neighborhood of the changed cells.

    It uses several ranges so that one late-arriving file does not widen the scan to the full history.
    """
    min_cell, max_cell = (
        changed_cells_df.agg(F.min("cell"), F.max("cell")).fillna(0.0).first()
    )
    bucket = width_bucket("cell", lit(min_cell), lit(max_cell + 1), MAX_CELL_RANGES)
    ranges = (
        changed_cells_df.groupBy(bucket)
        .agg(
            F.min("cell") - NEIGHBOR_RADIUS_CELLS, F.max("cell") + NEIGHBOR_RADIUS_CELLS
        )
        .collect()
    )
    return reduce(
        or_, (col("cell").between(start, end) for _, start, end in ranges), lit(False)
    )


class FlowletCells:
    """State table of the first and last timestamp per flow, cell and capture file. Data files are sorted by cell."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, CELL_SCHEMA, CELL_KEY, FLOW_KEY)

    def start_from(self, packets_df: DataFrame, batch_id: int) -> DataFrame:
        """Rebuild the table from ``packets_df`` and return the flowlet count as a single row."""
        self._table.replace(
            _aggregate_changed_cells(packets_df.withColumn("is_added", lit(True))),
            batch_id,
        )
        return _count_flowlets(self._table.read(batch_id + 1))

    def apply(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return rows that sum to the flowlet count delta. A replay returns the same result.

        ``changes_df`` must contain all old and new packets of each changed file, with ``is_added`` true for new ones.
        """
        changed_cells_df = scratch_table(_aggregate_changed_cells(changes_df))
        steps = (
            partial(step, changed_cells_df, batch_id)
            for step in (self._neighbours, self._table.upsert)
        )
        previous_cells_df, _ = run_concurrently(self._table.spark, *steps)
        unchanged_cells_df = previous_cells_df.join(
            force_shuffle_join(changed_cells_df), list(CELL_KEY), "left_anti"
        )
        new_count_df = _count_flowlets(
            unchanged_cells_df.unionByName(
                changed_cells_df.filter("NOT removed").drop("removed")
            )
        )
        return new_count_df.union(
            _count_flowlets(previous_cells_df).select(-col(new_count_df.columns[0]))
        )

    def _neighbours(self, changed_cells_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the stored blocks around the changed cells, pruning the scan by cell range and the buckets by flow."""
        blocks = array_distinct(
            array(
                _get_block_index(-NEIGHBOR_RADIUS_CELLS),
                _get_block_index(NEIGHBOR_RADIUS_CELLS),
            )
        )
        block_keys_df = force_shuffle_join(
            changed_cells_df.select(explode(blocks).alias("block"), *FLOW_KEY)
        )
        stored_df = self._table.read(
            batch_id,
            like=changed_cells_df,
            where=_build_neighbor_filter(changed_cells_df),
        ).withColumn("block", _get_block_index())
        return scratch_table(
            stored_df.join(block_keys_df, ["block", *FLOW_KEY], "left_semi").drop(
                "block"
            )
        )
