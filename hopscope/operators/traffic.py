"""Traffic volume by address, port and time. Packets are aggregated before they are joined to the network tables."""

import math
import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    grouping_id,
    lit,
    row_number,
    struct,
    when,
)

from hopscope.functions.arithmetic import (
    floor_to_multiple,
    divide_and_round,
    sum_or_zero,
)
from hopscope.functions.packets import (
    PORT_COLUMNS,
    MICROS_PER_SECOND,
    capture_port_id,
    in_flow,
    is_inbound,
    is_outbound,
    to_microseconds,
    volume_rollup_aggregates,
    volume_aggregates,
)
from hopscope.operators.integrity import deduplicate_frames
from hopscope.operators.network import (
    CAPTURE_POINT_KEYS,
    join_switch_ports,
    get_outbound_packets,
)
from hopscope.plans.ordered import SLICE_COLUMN, assign_overlapping_slices
from hopscope.schemas import FLOW_KEY

BURST_WINDOWS_PER_SLICE = 100
MAX_SPELLING_VARIANTS = 64
PAGE_PROBE_SECONDS = (0.01, 0.25, 4.0, 64.0, 1_024.0)


def port_counts(packets: DataFrame, direction: str = "out") -> DataFrame:
    """Return ``packet_count`` per capture ``port_id`` for one direction. Also supports streaming DataFrames."""
    return (
        packets.filter(col("capture_direction") == direction)
        .groupBy(col(PORT_COLUMNS[direction]).alias("port_id"))
        .agg(count("*").alias("packet_count"))
    )


def compute_port_shares(
    counts: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Add port names and percentages to :func:`port_counts`. The total includes packets at unknown ports."""
    # Unknown ports are grouped into one row, so the unpartitioned window is bounded by the number of ports.
    total_packets = F.sum("packet_count").over(Window.partitionBy())
    return (
        join_switch_ports(counts, ports, switches, "left")
        .groupBy("switch_name", "port_number")
        .agg(F.sum("packet_count").alias("packet_count"))
        .withColumn(
            "percent_of_total",
            divide_and_round(col("packet_count") * 100, total_packets, 2),
        )
        .filter(col("switch_name").isNotNull())
        .orderBy(desc("percent_of_total"), "switch_name", "port_number")
    )


def packets_per_port(
    packets: DataFrame, ports: DataFrame, switches: DataFrame, direction: str = "out"
) -> DataFrame:
    """Return each switch port's packet count and percentage of the total, busiest first. Idle ports are omitted."""
    return compute_port_shares(port_counts(packets, direction), ports, switches)


def average_payload(packets: DataFrame) -> DataFrame:
    """Return the mean payload size per capture direction, to four decimals. Includes zero lengths but not nulls."""
    return (
        packets.filter(col("payload_length").isNotNull())
        .groupBy("capture_direction")
        .agg(
            divide_and_round(F.sum("payload_length"), count("*"), 4).alias(
                "avg_payload_length"
            )
        )
        .orderBy("capture_direction")
    )


def top_talkers(packets: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` sender addresses and the top ``k`` receiver addresses by packet count."""
    roles = packets.select(
        col("src_ip").alias("sender"), col("dst_ip").alias("receiver"), "total_length"
    )
    grouped = roles.unpivot(
        "total_length", ["sender", "receiver"], "role", "address"
    ).groupBy("role", "address")
    ranked = top_k_by_packet_count(
        grouped.agg(*volume_aggregates()), "role", "address", k
    )
    return ranked.select("role", "rank", "address", "packet_count", "total_bytes")


def top_k_by_packet_count(
    totals: DataFrame, group_col: str, tiebreak_col: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by ``packet_count`` with their ``rank``, breaking ties by ``tiebreak_col``.

    Spark pushes the rank filter down as a per-task top-k, so only k rows per task and group are shuffled.
    """
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(desc("packet_count"), tiebreak_col)
    )
    return totals.withColumn("rank", rank).filter(col("rank") <= k)


def rank_switch_bottlenecks(
    packets: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Return inbound and outbound traffic per switch, ranked by ``deficit`` (packets in minus packets out)."""
    per_port = packets.groupBy(
        capture_port_id().alias("port_id"), "capture_direction"
    ).agg(*volume_aggregates())
    return (
        join_switch_ports(per_port, ports, switches)
        .groupBy("switch_name")
        .agg(
            sum_or_zero(when(is_inbound(), col("packet_count"))).alias("packets_in"),
            sum_or_zero(when(is_outbound(), col("packet_count"))).alias("packets_out"),
            sum_or_zero(when(is_inbound(), col("total_bytes"))).alias("bytes_in"),
            sum_or_zero(when(is_outbound(), col("total_bytes"))).alias("bytes_out"),
        )
        .withColumn("deficit", col("packets_in") - col("packets_out"))
        .withColumn(
            "rank", row_number().over(Window.orderBy(desc("deficit"), "switch_name"))
        )
    )


def protocol_filter(packets: DataFrame, protocols: Iterable[str]) -> DataFrame:
    """Return packets whose highest decoded protocol is in ``protocols``, ignoring case for ASCII letters only."""
    conditions = []
    for protocol in protocols:
        char_cases = [
            sorted({char.lower(), char.upper()}) if char.isascii() else [char]
            for char in protocol
        ]
        if math.prod(map(len, char_cases)) <= MAX_SPELLING_VARIANTS:
            # An IN list of case variants can use Parquet dictionary filtering; a function of the column cannot.
            conditions.append(
                col("protocol").isin(
                    ["".join(variant) for variant in product(*char_cases)]
                )
            )
        else:
            conditions.append(col("protocol").rlike(rf"(?i)\A{re.escape(protocol)}\z"))
    return packets.filter(reduce(or_, conditions, lit(False)))


def packet_browse(
    packets: DataFrame,
    ports: DataFrame,
    switches: DataFrame,
    where: Column | str | None = None,
    after: tuple[float, int] | None = None,
    page_size: int = 100,
    probe_seconds: Sequence[float] = (),
) -> DataFrame:
    """Return one page of packets in time order, with the switch and port that captured them.

    ``after`` is the keyset pagination cursor: the ``(timestamp_seconds, id)`` of the previous page's last row.
    The page's upper bound is computed from the timestamp column alone, and both bounds are pushed down to the scan,
    so other columns are only read for the page's time range. If the table is clustered by time, later timestamps
    can be skipped too: the search is limited to the first of the increasing ``probe_seconds`` intervals after the
    cursor that contains a full page.
    """
    sort_keys = ("timestamp_seconds", "id")
    ts = col("timestamp_seconds")
    filtered = packets if where is None else packets.filter(where)
    if after is not None:
        cursor_ts, cursor_id = after
        filtered = filtered.filter(
            (ts > cursor_ts) | ((ts == cursor_ts) & (col("id") > cursor_id))
        )
        probes = (
            filtered.filter(ts <= cursor_ts + interval) for interval in probe_seconds
        )
        filtered = next(
            (probe for probe in probes if probe.limit(page_size).count() == page_size),
            filtered,
        )
    max_ts = filtered.select(ts).orderBy(ts).limit(page_size).agg(F.max(ts)).scalar()
    page = (
        filtered.filter(ts <= max_ts)
        .orderBy(*sort_keys)
        .limit(page_size)
        .withColumn("port_id", capture_port_id())
    )
    enriched = join_switch_ports(page, ports, switches, "left")
    return enriched.select(*packets.columns, "switch_name", "port_number").orderBy(
        *sort_keys
    )


def traffic_trend(
    packets: DataFrame, bucket_seconds: float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate packets and bytes by time bucket and the ``by`` columns. Empty buckets are omitted."""
    bucket_us = round(bucket_seconds * MICROS_PER_SECOND)
    if bucket_us < 1:
        raise ValueError("a bucket must last at least a microsecond")
    bucket_start = floor_to_multiple(to_microseconds(), bucket_us) / MICROS_PER_SECOND
    return packets.groupBy(bucket_start.alias("bucket_start"), *by).agg(
        *volume_aggregates()
    )


def compute_protocol_mix(
    packets: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Count outbound packets, bytes and distinct flows by switch and protocol, with all subtotals marked by ``*``."""
    level = lit(["switch_protocol", "switch", "protocol", "total"])[
        grouping_id().cast("int")
    ]
    # A flow has one row per switch that sent it. Flagging one of them turns all distinct counts into plain counts.
    first_switch = F.min("switch_name").over(Window.partitionBy(*FLOW_KEY))
    flow_count = when(grouping("switch_name") == 0, count_if("is_flow")).otherwise(
        count_if("is_first")
    )
    return (
        get_outbound_packets(packets, ports, switches)
        .groupBy(*FLOW_KEY, "switch_name")
        .agg(*volume_aggregates())
        .withColumns(
            {
                "is_flow": in_flow(),
                "is_first": in_flow() & (col("switch_name") == first_switch),
            }
        )
        .cube("switch_name", "protocol")
        .agg(
            level.alias("level"),
            *volume_rollup_aggregates(),
            flow_count.alias("flow_count"),
        )
        .fillna("*", ["switch_name", "protocol"])
        .select(
            "level",
            "switch_name",
            "protocol",
            "packet_count",
            "total_bytes",
            "flow_count",
        )
    )


def find_port_microbursts(packets: DataFrame, window_us: int = 10_000) -> DataFrame:
    """Return the peak bytes in any sliding ``window_us`` per port and direction, and when that peak first occurred."""
    per_timestamp = (
        deduplicate_frames(packets)
        .withColumn("port_id", capture_port_id())
        .filter(col("total_length").isNotNull() & col("port_id").isNotNull())
        .groupBy(*CAPTURE_POINT_KEYS, to_microseconds().alias("us"))
        .agg(*volume_aggregates())
    )
    slice_window = Window.partitionBy(*CAPTURE_POINT_KEYS, SLICE_COLUMN).orderBy("us")

    def rolling_sum(column: str) -> Column:
        # Spark recomputes a sliding frame for every row; two running sums cost only one addition each per row.
        running_total = F.sum(column).over(
            slice_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired_total = F.sum(column).over(
            slice_window.rangeBetween(Window.unboundedPreceding, -window_us)
        )
        return running_total - coalesce(expired_total, lit(0))

    burst = struct(
        "peak_bytes",
        (-col("us")).alias("earliness"),
        col("us").alias("peak_end_us"),
        "peak_packets",
    )
    return (
        assign_overlapping_slices(
            per_timestamp, "us", BURST_WINDOWS_PER_SLICE * window_us, ahead=window_us
        )
        .withColumns(
            {
                "peak_bytes": rolling_sum("total_bytes"),
                "peak_packets": rolling_sum("packet_count"),
            }
        )
        .filter("NOT is_copy")
        .groupBy(*CAPTURE_POINT_KEYS)
        .agg(F.max(burst).alias("peak"))
        .select(
            *CAPTURE_POINT_KEYS,
            "peak.peak_bytes",
            "peak.peak_end_us",
            "peak.peak_packets",
        )
    )
