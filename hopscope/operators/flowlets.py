"""Flowlet analysis. A flowlet is a burst of a flow, separated by gaps long enough to reroute without reordering."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    rint,
    sequence,
    struct,
    when,
)

from hopscope.functions.arithmetic import floor_div, sum_or_zero
from hopscope.functions.packets import (
    MICROS_PER_SECOND,
    in_flow,
    is_outbound,
    to_microseconds,
    volume_rollup_aggregates,
    volume_aggregates,
)
from hopscope.operators.integrity import deduplicate_frames
from hopscope.operators.network import get_outbound_packets
from hopscope.plans.crowding import (
    HOT_KEY_MIN_ROWS,
    detect_hot_keys,
    repartition_if_large,
)
from hopscope.plans.ordered import SLICE_COLUMN, with_lag
from hopscope.plans.sessions import (
    time_cell_index,
    span_bounds,
    merge_spans,
    aggregate_time_cells,
    with_session_number,
)
from hopscope.schemas import FLOW_KEY

GAP_SECONDS = 0.05
GAP_US = 50_000
SWEEP_GAPS_US = (1_000, 5_000, 10_000, 50_000, 100_000, 500_000, 1_000_000)
SLICE_SECONDS = 0.25
CELLS_PER_SLICE = 512
SWEEP_SLICE_US = 4 * MICROS_PER_SECOND
SWITCH_FLOW_KEYS = ("switch_name", *FLOW_KEY)


def _is_flowlet_start(
    timestamp: Column, prev_timestamp: Column, gap_seconds: float, exact: bool
) -> Column:
    if exact:
        return prev_timestamp.isNull() | (
            to_microseconds(timestamp) - to_microseconds(prev_timestamp)
            > round(gap_seconds * MICROS_PER_SECOND)
        )
    return prev_timestamp.isNull() | (timestamp - prev_timestamp > gap_seconds)


def mark_flowlet_starts(
    packets: DataFrame,
    gap_seconds: float = GAP_SECONDS,
    exact: bool = False,
    by: Sequence[str] = (),
    crowded_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return each outbound flow packet with the previous packet's timestamp and a flowlet start flag.

    Packets from all ports are grouped together, so copies from other hops can mask a gap. Pass extra grouping
    columns in ``by`` (such as ``switch_name`` from :func:`get_forwarded_packets`) to separate them. Gaps are
    floating-point differences, so a gap of exactly ``gap_seconds`` can land on either side of the threshold.
    Set ``exact`` to compare integer microseconds instead.
    """
    keys = [*by, *FLOW_KEY]
    timestamp = col("timestamp_seconds")
    timestamp_keys = [*keys, "timestamp_seconds"]
    outbound = packets.filter(is_outbound() & in_flow()).select("id", *timestamp_keys)

    def with_prev_timestamp(df: DataFrame) -> DataFrame:
        order_columns = ["timestamp_seconds", "id"]
        return with_lag(
            df,
            keys,
            order_columns,
            rint(timestamp / SLICE_SECONDS),
            "timestamp_seconds",
            "prev_ts",
        )

    is_hot_key = detect_hot_keys(outbound, timestamp_keys, crowded_rows)
    if is_hot_key is None:
        lagged = with_prev_timestamp(outbound)
    else:
        # Time slicing cannot split rows that share a timestamp, but all except the first have it as their prev_ts.
        first_rows = (
            outbound.filter(is_hot_key)
            .groupBy(*timestamp_keys)
            .agg(F.min("id").alias("id"))
        )
        tied_rows = (
            outbound.filter(is_hot_key)
            .join(first_rows.select("id"), "id", "left_anti")
            .withColumn("prev_ts", timestamp)
        )
        lagged = with_prev_timestamp(
            outbound.filter(~is_hot_key).unionByName(first_rows)
        ).unionByName(tied_rows)
    return lagged.withColumn(
        "is_new_flowlet",
        _is_flowlet_start(timestamp, col("prev_ts"), gap_seconds, exact).cast("int"),
    )


def flowlet_count(
    packets: DataFrame,
    gap_seconds: float = GAP_SECONDS,
    exact: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the packets that :func:`mark_flowlet_starts` flags, without shuffling individual packets.

    In a time cell shorter than the gap, only the first packet can start a flowlet, so only each cell's first and
    last timestamps are needed. The cell width is a power of two to keep floating-point division exact. A flow's
    cells are partitioned into overlapping slices that also include the preceding cells within lookback range.
    """
    if gap_seconds < 1 / MICROS_PER_SECOND:
        raise ValueError("the gap must last at least a microsecond")
    cell_seconds = 2.0 ** math.floor(
        math.log2(gap_seconds / 2 if exact else gap_seconds)
    )
    overlap_cells = math.ceil(2 * gap_seconds / cell_seconds) + 1
    current_slice, next_slice = (
        floor((col("cell") + offset) / CELLS_PER_SLICE) for offset in (0, overlap_cells)
    )
    cells = (
        packets.filter(is_outbound() & in_flow())
        .groupBy(
            *by, *FLOW_KEY, rint(col("timestamp_seconds") / cell_seconds).alias("cell")
        )
        .agg(
            F.min("timestamp_seconds").alias("first_ts"),
            F.max("timestamp_seconds").alias("last_ts"),
        )
        .withColumn(SLICE_COLUMN, explode(sequence(current_slice, next_slice)))
        .withColumn(
            "prev_ts",
            lag("last_ts").over(
                Window.partitionBy(*by, *FLOW_KEY, SLICE_COLUMN).orderBy("cell")
            ),
        )
        .filter(col(SLICE_COLUMN) == current_slice)
    )
    is_start = _is_flowlet_start(col("first_ts"), col("prev_ts"), gap_seconds, exact)
    return cells.agg(count_if(is_start).alias("estimated_outbound_flowlet_count"))


def get_forwarded_packets(
    packets: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Return deduplicated flow packets sent by known switches, with their switch, port and timestamp ``us``."""
    return get_outbound_packets(
        deduplicate_frames(packets).filter(in_flow()), ports, switches
    ).withColumn("us", to_microseconds())


def compute_switch_flowlets(
    packets: DataFrame, ports: DataFrame, switches: DataFrame, gap_us: int = GAP_US
) -> DataFrame:
    """Return the flowlets sent by each switch, with their time span, volume, first port and port count."""
    cells = aggregate_time_cells(
        get_forwarded_packets(packets, ports, switches),
        [*SWITCH_FLOW_KEYS, "port_number"],
        gap_us,
        *volume_aggregates(),
        F.min(struct("us", "id")).alias("first_packet"),
    )
    # Both aggregations reuse the window's partitioning and have numeric buffers, so neither shuffles nor sorts.
    return (
        with_session_number(cells, SWITCH_FLOW_KEYS, gap_us, ties=["first_packet"])
        .groupBy(*SWITCH_FLOW_KEYS, "session", "port_number")
        .agg(
            *span_bounds(), *volume_rollup_aggregates(), bool_or("opens").alias("opens")
        )
        .groupBy(*SWITCH_FLOW_KEYS, col("session").alias("flowlet_number"))
        .agg(
            *span_bounds(),
            *volume_rollup_aggregates(),
            max_by("port_number", "opens").alias("port_number"),
            count("*").alias("port_count"),
        )
    )


def sweep_flowlet_gaps(
    packets: DataFrame,
    ports: DataFrame,
    switches: DataFrame,
    gaps_us: Sequence[int] = SWEEP_GAPS_US,
    crowded_rows: int = 10 * HOT_KEY_MIN_ROWS,
    slice_us: int = SWEEP_SLICE_US,
) -> DataFrame:
    """Compute flowlet counts and sizes for several gap thresholds, to help choose a timeout.

    All thresholds share one sort: a flowlet's size is the running total at its end minus the running total at the
    end of the previous flowlet. Hot flows are sorted in time slices, and only the first and last flowlet of each
    slice are considered for merging across slices.
    """
    gaps = lit(sorted(set(gaps_us))).cast("array<bigint>")
    is_hot_key = detect_hot_keys(packets, FLOW_KEY, crowded_rows)
    time_slice = when(
        lit(False) if is_hot_key is None else is_hot_key,
        floor_div(col("start_us"), slice_us),
    )
    slice_window = Window.partitionBy(*SWITCH_FLOW_KEYS, SLICE_COLUMN).orderBy(
        "start_us"
    )
    gap_window = Window.partitionBy(*SWITCH_FLOW_KEYS, SLICE_COLUMN, "gap_us").orderBy(
        "end_us"
    )
    size_columns = ("packet_count", "total_bytes")
    is_last = col("next_us").isNull()
    cells = aggregate_time_cells(
        get_forwarded_packets(packets, ports, switches),
        SWITCH_FLOW_KEYS,
        min(gaps_us),
        *volume_aggregates(),
    )
    # Each packet can end one flowlet per threshold, and Spark cannot infer that fan-out from the shuffle size.
    max_flowlets = packets.filter(is_outbound()).count() * len(set(gaps_us))
    flowlets = (
        repartition_if_large(
            cells.withColumn(SLICE_COLUMN, time_slice),
            max_flowlets,
            *SWITCH_FLOW_KEYS,
            SLICE_COLUMN,
        )
        .withColumns(
            {
                "next_us": lead("start_us").over(slice_window),
                "first_us": F.min("start_us").over(slice_window),
            }
        )
        .withColumns({name: F.sum(name).over(slice_window) for name in size_columns})
        .withColumn("gap_us", explode(gaps))
        .filter(is_last | (col("next_us") - col("end_us") > col("gap_us")))
        .withColumn("start_us", coalesce(lag("next_us").over(gap_window), "first_us"))
        .withColumns(
            {
                name: col(name) - lag(name, default=0).over(gap_window)
                for name in size_columns
            }
        )
    )
    if is_hot_key is not None:
        at_slice_boundary = col(SLICE_COLUMN).isNotNull() & (
            is_last | (col("start_us") == col("first_us"))
        )
        merged = merge_spans(
            flowlets.filter(at_slice_boundary),
            [*SWITCH_FLOW_KEYS, "gap_us"],
            col("gap_us"),
            *volume_rollup_aggregates(),
        )
        flowlets = flowlets.filter(~at_slice_boundary).unionByName(
            merged, allowMissingColumns=True
        )
    # Add a placeholder row per threshold so it appears in the report even when there is no traffic.
    gap_placeholders = packets.sparkSession.range(1, numPartitions=1).select(
        explode(gaps).alias("gap_us")
    )
    return (
        flowlets.select("gap_us", *size_columns)
        .unionByName(gap_placeholders, allowMissingColumns=True)
        .groupBy("gap_us")
        .agg(
            count("packet_count").alias("flowlet_count"),
            count_if(col("packet_count") == 1).alias("single_packet_count"),
            F.max("packet_count").alias("max_packets"),
            F.max("total_bytes").alias("max_bytes"),
        )
    )


def count_flowlet_path_changes(
    packets: DataFrame, ports: DataFrame, switches: DataFrame, gap_us: int = GAP_US
) -> DataFrame:
    """Count egress port changes per switch, both between flowlets (expected) and within a flowlet.

    Packets are sorted only within time cells, which are too short to contain a flowlet gap. The flow-level window
    runs over the aggregated cells.
    """
    cell_window = Window.partitionBy("cell", *SWITCH_FLOW_KEYS).orderBy("us", "id")
    port = col("port_number")
    prev_port = col("port_before")
    next_port = col("port_after")
    cells = (
        get_forwarded_packets(packets, ports, switches)
        .select("*", time_cell_index(gap_us))
        .withColumns(
            {
                "port_before": lag(port).over(cell_window),
                "port_after": lead(port).over(cell_window),
            }
        )
        .groupBy("cell", *SWITCH_FLOW_KEYS)
        .agg(
            F.min("us").alias("start_us"),
            F.max("us").alias("end_us"),
            F.max(when(prev_port.isNull(), port)).alias("first_port"),
            F.max(when(next_port.isNull(), port)).alias("last_port"),
            count_if(port != prev_port).alias("inner_changes"),
        )
    )
    flow_window = Window.partitionBy(*SWITCH_FLOW_KEYS).orderBy("cell")
    follows_gap = col("paused")
    port_changed = col("moved")
    flows = (
        cells.withColumn(
            "paused", col("start_us") - lag("end_us").over(flow_window) > gap_us
        )
        .withColumn("moved", col("first_port") != lag("last_port").over(flow_window))
        .groupBy(*SWITCH_FLOW_KEYS)
        .agg(
            count_if(follows_gap).alias("pause_count"),
            count_if(follows_gap & port_changed).alias("changes_at_pause"),
            (count_if(~follows_gap & port_changed) + F.sum("inner_changes")).alias(
                "changes_in_flowlet"
            ),
        )
    )
    return flows.groupBy("switch_name").agg(
        count("*").alias("flow_count"),
        count_if(col("changes_at_pause") + col("changes_in_flowlet") > 0).alias(
            "moved_flow_count"
        ),
        *(
            sum_or_zero(name).alias(name)
            for name in ("pause_count", "changes_at_pause", "changes_in_flowlet")
        ),
    )
