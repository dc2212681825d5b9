"""The last step of decoding: TCP values that depend on earlier segments of the same connection and file."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    first,
    greatest,
    inline,
    last,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from hopscope.functions.arithmetic import floor_div
from hopscope.functions.wire import SEQUENCE_SPACE
from hopscope.operators.decoding import decode_frames, with_tcp_headers
from hopscope.plans.crowding import repartition_if_large
from hopscope.plans.lineage import scratch_table
from hopscope.schemas import ENDPOINT_COLUMNS
from hopscope.sources.captures import FRAMES_PER_RUN, unpack_captures
from hopscope.sources.folders import Workload

TCP_BASELINE_COLUMNS = ("seq_start", "ack_start", "scale")
# Minimum size of a TCP segment in a capture: its record, Ethernet, IP and TCP headers.
MIN_SEGMENT_BYTES = 16 + 14 + 20 + 20


def _with_tcp_baselines(
    segments: DataFrame, *partition_cols: str, most_rows: int = 0
) -> DataFrame:
    """Add base sequence and acknowledgement numbers, and the window ``scale`` from the direction's latest SYN.

    A direction's base is its first segment's sequence number, minus one unless that segment is a SYN.
    Acknowledgements are relative to the reverse direction's base. Most files contain only one direction, so the
    fallback is the first acknowledgement number minus one.

    Both directions share a window partition, so only one sort is needed. If given, ``most_rows`` is an upper bound
    on the total row count and is used to size the tasks.
    """
    src = struct(col("src_l4_port").alias("port"), col("src_ip").alias("ip"))
    dst = struct(col("dst_l4_port").alias("port"), col("dst_ip").alias("ip"))
    low = least(src, dst)
    high = greatest(src, dst)
    endpoints = {
        "high_port": high.port,
        "high_ip": high.ip,
        "low_port": low.port,
        "low_ip": low.ip,
    }
    # Both flags are true for a self-connection, whose forward and reverse directions are the same.
    directions = {"from_low": src <= dst, "from_high": src >= dst}

    connection_window = Window.partitionBy(*endpoints, *partition_cols).orderBy(
        "packet_number"
    )
    full_window = connection_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = connection_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_syn = col("is_syn")
    from_low = col("from_low")
    base_seq = col("raw_seq") - (~is_syn).cast("int")
    scale = coalesce("window_scale", lit(1))
    low_base, high_base = (
        first(when(col(d), base_seq), True).over(full_window) for d in directions
    )
    low_scale, high_scale = (
        last(when(col(d) & is_syn, scale), True).over(running_window)
        for d in directions
    )
    reverse_base = when(from_low, high_base).otherwise(low_base)
    baselines = {
        "seq_start": when(from_low, low_base).otherwise(high_base),
        "ack_start": coalesce(
            reverse_base, first("raw_ack", True).over(full_window) - 1
        ),
        "scale": when(from_low, low_scale).otherwise(high_scale),
    }
    partitioned = repartition_if_large(
        segments.withColumns({**endpoints, **directions}),
        most_rows,
        *endpoints,
        *partition_cols
    )
    return partitioned.withColumns(baselines).drop(*endpoints, *directions)


def _with_tcp_baselines_by_run(segments: DataFrame, most_rows: int) -> DataFrame:
    """Add TCP baselines for captures whose connections may be too large for a single task.

    In each run of frames, only three segments per direction can affect other runs: the first segment, the first
    with an acknowledgement and the last SYN. File-wide baselines are computed from these and joined back to each run.
    """
    join_keys = ["capture_file", "run", *ENDPOINT_COLUMNS]
    segments = scratch_table(
        segments.withColumn("run", floor_div(col("packet_number"), FRAMES_PER_RUN))
    )
    segment = struct("packet_number", "is_syn", "raw_seq", "raw_ack", "window_scale")
    first_ack = F.min(when(col("raw_ack").isNotNull(), segment))
    last_syn = F.max(when(col("is_syn"), segment))
    baseline_segments = (
        segments.filter(col("protocol") == "TCP")
        .groupBy(*join_keys)
        .agg(
            array_compact(array(F.min(segment), first_ack, last_syn)).alias("landmarks")
        )
        .select(*join_keys, inline("landmarks"))
    )
    initial_baselines = min_by(struct(*TCP_BASELINE_COLUMNS), "packet_number").alias(
        "carried"
    )
    run_baselines = (
        _with_tcp_baselines(baseline_segments, "capture_file")
        .groupBy(*join_keys)
        .agg(initial_baselines)
    )
    return (
        _with_tcp_baselines(segments, "capture_file", "run", most_rows=most_rows)
        .join(run_baselines, join_keys, "left")
        .withColumns(
            {name: col("carried")[name] for name in ("seq_start", "ack_start")}
        )
        .withColumn("scale", coalesce("scale", "carried.scale"))
        .drop("run", "carried")
    )


def decode_captures(
    files: DataFrame,
    frame_transform: Callable[[DataFrame], DataFrame] | None = None,
    workload: Workload | None = None,
) -> DataFrame:
    """Decode captures into frames with all packet table fields; see :func:`unpack_captures` for the rows returned.

    ``seq`` and ``ack`` are relative to each direction's start within the file, and ``window_size`` is scaled.
    This requires a shuffle, so ``frame`` is dropped beforehand; use ``frame_transform`` to derive columns from it
    first. ``is_outsized`` is set on frames from captures that were split across tasks.
    """

    def decode_headers(frames: DataFrame, is_outsized: bool) -> DataFrame:
        parsed = with_tcp_headers(decode_frames(frames)).withColumn(
            "is_outsized", lit(is_outsized)
        )
        return (frame_transform(parsed) if frame_transform else parsed).drop("frame")

    workload = workload or Workload.of(files)
    max_rows = workload.total_bytes // MIN_SEGMENT_BYTES
    regular_frames, outsized_frames = unpack_captures(files, workload=workload)
    decoded = _with_tcp_baselines(
        decode_headers(regular_frames, False), "capture_file", most_rows=max_rows
    )
    if outsized_frames is not None:
        decoded = decoded.unionByName(
            _with_tcp_baselines_by_run(decode_headers(outsized_frames, True), max_rows)
        )
    scale = when(col("is_syn"), 1).otherwise(coalesce("scale", lit(1)))
    tcp_columns = {
        "seq": pmod(col("raw_seq") - col("seq_start"), lit(SEQUENCE_SPACE)),
        "ack": pmod(col("raw_ack") - col("ack_start"), lit(SEQUENCE_SPACE)),
        "window_size": col("raw_window").cast("long") * scale,
    }
    return decoded.withColumns(tcp_columns).drop(*TCP_BASELINE_COLUMNS)
