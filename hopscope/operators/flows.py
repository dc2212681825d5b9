"""Flows, bidirectional conversations and NetFlow-style records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from hopscope.functions.arithmetic import floor_div, sum_or_zero
from hopscope.functions.packets import (
    MICROS_PER_SECOND,
    capture_port_id,
    in_flow,
    to_microseconds,
    volume_rollup_aggregates,
    volume_aggregates,
)
from hopscope.operators.integrity import deduplicate_frames
from hopscope.operators.network import filter_ingress_packets
from hopscope.plans.graphs import traverse_chains
from hopscope.plans.lineage import scratch_table
from hopscope.plans.matching import with_nearest_events
from hopscope.plans.ordered import SLICE_COLUMN, assign_overlapping_slices
from hopscope.plans.sessions import (
    time_cell_index,
    aggregate_time_cells,
    with_session_number,
)
from hopscope.schemas import FLOW_KEY

IDLE_TIMEOUT_US = 15 * MICROS_PER_SECOND
ACTIVE_TIMEOUT_US = 60 * MICROS_PER_SECOND


def distinct_flows(
    packets: DataFrame,
    src_ip: str | None = None,
    port_id: int | None = None,
    direction: str | None = None,
) -> DataFrame:
    """Return packet and byte counts per flow, largest first, optionally filtered by source address.

    A packet is counted each time it was captured. Use ``port_id`` and ``direction`` to select one capture point.
    """
    filtered = packets.filter(in_flow() & col("total_length").isNotNull())
    for column, filter_value in (
        (col("src_ip"), src_ip),
        (capture_port_id(), port_id),
        (col("capture_direction"), direction),
    ):
        if filter_value is not None:
            filtered = filtered.filter(column == filter_value)
    return (
        filtered.groupBy(*FLOW_KEY)
        .agg(*volume_aggregates())
        .orderBy(desc("total_bytes"), *FLOW_KEY)
    )


def get_ingress_flow_packets(
    packets: DataFrame, ports: DataFrame, links: DataFrame
) -> DataFrame:
    """Return deduplicated flow packets captured at network ingress, with their timestamp ``us``."""
    return filter_ingress_packets(
        deduplicate_frames(packets).filter(in_flow()), ports, links
    ).withColumn("us", to_microseconds())


def aggregate_conversations(
    packets: DataFrame, ports: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate both directions of each flow into one row. Endpoint ``a`` sorts first by address, then port."""
    source = struct(col("src_ip").alias("ip"), col("src_l4_port").alias("port"))
    destination = struct(col("dst_ip").alias("ip"), col("dst_l4_port").alias("port"))
    a = least(source, destination)
    b = greatest(source, destination)
    from_a = col("from_a")
    return (
        get_ingress_flow_packets(packets, ports, links)
        .withColumns(
            {
                "a_ip": a.ip,
                "a_port": a.port,
                "b_ip": b.ip,
                "b_port": b.port,
                "from_a": source <= destination,
            }
        )
        .groupBy("a_ip", "a_port", "b_ip", "b_port", "protocol")
        .agg(
            count_if(from_a).alias("packets_ab"),
            count_if(~from_a).alias("packets_ba"),
            sum_or_zero(when(from_a, col("total_length"))).alias("bytes_ab"),
            sum_or_zero(when(~from_a, col("total_length"))).alias("bytes_ba"),
            F.min("us").alias("start_us"),
            (F.max("us") - F.min("us")).alias("duration_us"),
        )
    )


def _find_record_starts(
    timestamp_totals: DataFrame, idle_us: int, active_us: int
) -> DataFrame:
    """Find each record's flow key and ``start_us`` by sessionizing on idle timeout, then splitting on active timeout."""
    cell_us = min(idle_us, MICROS_PER_SECOND)
    session_window = Window.partitionBy(*FLOW_KEY, "session")
    cells = scratch_table(
        with_session_number(
            aggregate_time_cells(timestamp_totals, FLOW_KEY, cell_us), FLOW_KEY, idle_us
        ).select(
            *FLOW_KEY,
            "cell",
            "start_us",
            F.min("start_us").over(session_window).alias("spell_start"),
            F.max("end_us").over(session_window).alias("spell_end"),
        )
    )
    long_session_cells = cells.filter(col("spell_end") - col("spell_start") > active_us)
    us = col("us")
    # Emit two rows per timestamp for a forward as-of match: a probe that finds the next record's start,
    # assuming a record starts at this timestamp, and an event that other probes can match.
    probe_and_event = array(
        struct(lit(False).alias("is_event"), (us + active_us + 1).alias("us")),
        struct(lit(True).alias("is_event"), us),
    )
    candidates = (
        timestamp_totals.select(*FLOW_KEY, "us", time_cell_index(cell_us))
        .join(long_session_cells, [*FLOW_KEY, "cell"])
        .select(
            *FLOW_KEY,
            "spell_start",
            "spell_end",
            us.alias("node"),
            inline(probe_and_event),
        )
        .filter(us.between(col("spell_start") + active_us + 1, col("spell_end")))
    )
    edges = with_nearest_events(candidates, FLOW_KEY, idle_us, idle_us + 1)
    session_starts = cells.filter(col("start_us") == col("spell_start"))
    return traverse_chains(
        session_starts.select(*FLOW_KEY, col("start_us").alias("node")),
        edges.select(*FLOW_KEY, "node", col("later_us").alias("neighbour")),
        FLOW_KEY,
    ).withColumnRenamed("node", "start_us")


def flow_records(
    packets: DataFrame,
    ports: DataFrame,
    links: DataFrame,
    idle_us: int = IDLE_TIMEOUT_US,
    active_us: int = ACTIVE_TIMEOUT_US,
) -> DataFrame:
    """Aggregate ingress packets into flow records, as a NetFlow exporter would.

    A packet starts a new record if it arrives more than ``idle_us`` after the flow's previous packet, or more than
    ``active_us`` after the first packet of the current record. Each record boundary therefore depends on the
    previous one. Boundaries are found by pointer doubling to avoid scanning a whole flow in a single task.
    """
    payload_bytes = sum_or_zero("payload_length").alias("payload_bytes")
    timestamp_totals = scratch_table(
        get_ingress_flow_packets(packets, ports, links)
        .groupBy(*FLOW_KEY, "us")
        .agg(*volume_aggregates(), payload_bytes)
    )
    next_start = lead("start_us").over(
        Window.partitionBy(*FLOW_KEY).orderBy("start_us")
    )
    records = _find_record_starts(timestamp_totals, idle_us, active_us).withColumn(
        "open_for", least(next_start - col("start_us") - 1, lit(active_us))
    )
    # Record starts are at least one slice width apart, so each timestamp joins to at most two records.
    slice_us = min(idle_us, active_us) + 1
    return (
        timestamp_totals.withColumn(SLICE_COLUMN, floor_div(col("us"), slice_us))
        .join(
            assign_overlapping_slices(
                records, "start_us", slice_us, ahead=col("open_for")
            ),
            [*FLOW_KEY, SLICE_COLUMN],
        )
        .filter((col("us") - col("start_us")).between(0, col("open_for")))
        .groupBy(*FLOW_KEY, "start_us")
        .agg(
            F.max("us").alias("end_us"),
            *volume_rollup_aggregates(),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )
