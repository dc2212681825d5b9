"""Streaming reports that are updated incrementally as packets arrive.

Files can arrive days late and out of order, so no report uses a watermark: a late packet updates the stored report
instead of being dropped. Each report stores its table and checkpoint under its ``output`` folder.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    max_by,
    timestamp_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hopscope.functions.arithmetic import floor_div
from hopscope.functions.packets import (
    MICROS_PER_SECOND,
    in_flow,
    in_tcp_flow,
    is_inbound,
    is_outbound,
    is_syn,
    is_syn_ack,
    to_microseconds,
    request_flow_key,
    volume_rollup_aggregates,
    volume_aggregates,
)
from hopscope.operators.flowlets import GAP_US
from hopscope.operators.links import ACTIVITY, link_activity, throughput_report
from hopscope.operators.network import at_edge, resolve_link_endpoints
from hopscope.operators.traffic import (
    top_k_by_packet_count,
    port_counts,
    compute_port_shares,
)
from hopscope.plans.lineage import scratch_table
from hopscope.plans.ordered import SLICE_COLUMN, assign_overlapping_slices
from hopscope.plans.sessions import aggregate_time_cells, with_session_number
from hopscope.plans.shaping import empty_table, run_concurrently
from hopscope.schemas import (
    DOUBLE,
    ENDPOINT_COLUMNS,
    FLOW_KEY,
    FRAME_KEY,
    INT,
    LONG,
    PACKET_SCHEMA,
    TEXT,
    build_schema,
)
from hopscope.streaming.running import (
    BatchSink,
    PacketStream,
    StoreStream,
    start_stream,
)
from hopscope.streaming.upserts import NUM_BUCKETS, UpsertTable

# State with one row per port or link needs few partitions, regardless of cluster size.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}
# State that grows with traffic is stored in RocksDB on executor disks, and only its changelog is checkpointed.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveReport:
    """A stream of ``updates`` and the ``sink`` that applies them to a stored ``table``."""

    updates: DataFrame
    mode: str
    sink: BatchSink
    table: UpsertTable
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the last checkpoint. Trigger every ``interval``, or if unset, process available data and stop."""
        checkpoint = f"{self.table.path}/checkpoint"
        return start_stream(
            self.updates, self.sink, checkpoint, interval, self.mode, self.settings
        )

    def read(self) -> DataFrame:
        """Return the report as of the last completed batch."""
        return self.table.read()


@dataclass(frozen=True)
class RunningTotals:
    """A running aggregation grouped by ``keys``: ``of`` aggregates packets and ``merges`` combine partial aggregates.

    For a streaming DataFrame, Spark keeps the totals in its state store. A store's loads are scanned inside each
    micro-batch, where streaming state is unavailable, so their totals are persisted in a table instead. Both use few
    partitions unless ``grows`` is set, meaning that the number of keys grows with traffic. The sink receives the
    totals that a batch updated, or all totals when ``mode`` is "complete".
    """

    of: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    merges: Sequence[Column]
    grows: bool = False
    mode: str = "update"


def _build_row_report(
    packets: PacketStream,
    transform: Callable[[DataFrame], DataFrame],
    sink: BatchSink,
    table: UpsertTable,
) -> LiveReport:
    """Build a report that applies ``transform`` to each batch's packets and passes the result to ``sink``."""
    if not isinstance(packets, StoreStream):
        return LiveReport(transform(packets), "append", sink, table)

    def process_commits(commits: DataFrame, batch_id: int) -> None:
        sink(transform(packets.packets(commits, batch_id)), batch_id)

    return LiveReport(packets.commits(), "append", process_commits, table)


def _build_totals_report(
    packets: PacketStream, totals: RunningTotals, sink: BatchSink, table: UpsertTable
) -> LiveReport:
    if not isinstance(packets, StoreStream):
        return LiveReport(
            totals.of(packets),
            totals.mode,
            sink,
            table,
            LARGE_STATE_CONF if totals.grows else SMALL_STATE_CONF,
        )

    def merge_and_write(batch_totals: DataFrame, batch_id: int) -> None:
        batch_totals = scratch_table(batch_totals)
        buckets = NUM_BUCKETS if totals.grows else 1
        state_table = UpsertTable(
            table.spark,
            f"{table.path}/totals",
            batch_totals.schema,
            totals.keys,
            totals.keys,
            buckets,
        )
        previous_totals = state_table.read(
            batch_id, like=None if totals.mode == "complete" else batch_totals
        )
        merged = scratch_table(
            batch_totals.unionByName(previous_totals)
            .groupBy(*totals.keys)
            .agg(*totals.merges)
        )
        run_concurrently(
            table.spark,
            partial(state_table.upsert, merged, batch_id),
            partial(sink, merged, batch_id),
        )

    return _build_row_report(packets, totals.of, merge_and_write, table)


def live_packets_per_port(
    packets: PacketStream, ports: DataFrame, switches: DataFrame, output: str
) -> LiveReport:
    """Build the per-port packet report. Any packet changes every port's share, so each batch overwrites the table."""
    schema = build_schema(
        switch_name=TEXT, port_number=INT, packet_count=LONG, percent_of_total=DOUBLE
    )
    table = UpsertTable(
        packets.sparkSession, output, schema, ["switch_name", "port_number"]
    )

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        table.replace(compute_port_shares(counts, ports, switches), batch_id)

    merge_exprs = [F.sum("packet_count").alias("packet_count")]
    return _build_totals_report(
        packets,
        RunningTotals(port_counts, ["port_id"], merge_exprs, mode="complete"),
        write_batch,
        table,
    )


def live_link_throughput(
    packets: PacketStream,
    links: DataFrame,
    ports: DataFrame,
    switches: DataFrame,
    output: str,
) -> LiveReport:
    """Build the link throughput report. Each batch upserts the links whose traffic changed."""
    spark = packets.sparkSession
    aggregate_activity = partial(link_activity, links=links)
    endpoints = resolve_link_endpoints(links, ports, switches)
    schema = throughput_report(
        aggregate_activity(empty_table(spark, PACKET_SCHEMA)), endpoints
    ).schema
    table = UpsertTable(spark, output, schema, ["link_id"])

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(throughput_report(updates, endpoints), batch_id)

    merge_exprs = [
        agg_func(name).alias(name)
        for agg_func, name in zip((F.sum, F.min, F.max), ACTIVITY)
    ]
    return _build_totals_report(
        packets,
        RunningTotals(aggregate_activity, ["link_id"], merge_exprs),
        write_batch,
        table,
    )


def live_top_talkers(
    packets: PacketStream,
    output: str,
    k: int = 10,
    window_seconds: int = 30,
    slide_seconds: int = 10,
) -> LiveReport:
    """Build a report of the top ``k`` source IPs by packet count in each sliding window.

    Counts never decrease, so a source can enter the top ``k`` only in a batch that updates its count. The new
    ranking can therefore be computed from the stored ranking and the updated counts, without scanning all state.
    """
    schema = build_schema(
        window_start=LONG, rank=INT, src_ip=TEXT, packet_count=LONG, total_bytes=LONG
    )
    table = UpsertTable(packets.sparkSession, output, schema, ["window_start", "rank"])
    window = F.window(
        timestamp_micros(to_microseconds()),
        f"{window_seconds} seconds",
        f"{slide_seconds} seconds",
    )

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        counts = df.groupBy(window, "src_ip").agg(*volume_aggregates())
        return counts.withColumn("window_start", unix_seconds("window.start")).drop(
            "window"
        )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        candidates = (
            updates.unionByName(table.read(before=batch_id), allowMissingColumns=True)
            .groupBy("window_start", "src_ip")
            .agg(
                F.max("packet_count").alias("packet_count"),
                max_by("total_bytes", "packet_count").alias("total_bytes"),
                max_by("rank", "packet_count").alias("rank_if_unchanged"),
            )
        )
        ranking = top_k_by_packet_count(candidates, "window_start", "src_ip", k)
        table.upsert(
            ranking.filter(~col("rank").eqNullSafe(col("rank_if_unchanged"))), batch_id
        )

    totals = RunningTotals(
        aggregate_by_window,
        ["window_start", "src_ip"],
        volume_rollup_aggregates(),
        grows=True,
    )
    return _build_totals_report(packets, totals, write_batch, table)


def live_flowlets(
    packets: PacketStream, output: str, gap_us: int = GAP_US, buckets: int = NUM_BUCKETS
) -> LiveReport:
    """Build a report of all outbound flowlets, including open ones. A late packet can extend one or merge two.

    Spark's session windows would either require a watermark or emit all sessions in every batch. Instead, the table
    serves as the state: each batch merges its packets with the stored flowlets of the same flows and writes only the
    changes. It reads only those flows' ``buckets``, whose files are sorted by time to enable data skipping.
    """
    flow_fields = {name: PACKET_SCHEMA[name].dataType for name in FLOW_KEY}
    schema = build_schema(
        **flow_fields, start_us=LONG, end_us=LONG, packet_count=LONG, total_bytes=LONG
    )
    table = UpsertTable(
        packets.sparkSession, output, schema, ["start_us", *FLOW_KEY], FLOW_KEY, buckets
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        cells = scratch_table(
            aggregate_time_cells(batch_df, FLOW_KEY, gap_us, *volume_aggregates())
        )
        min_us, max_us = cells.agg(
            F.min("start_us") - gap_us, F.max("end_us") + gap_us
        ).first()
        overlaps_batch = (col("end_us") >= min_us) & (col("start_us") <= max_us)
        spans = cells.unionByName(
            table.read(batch_id, like=cells, where=overlaps_batch),
            allowMissingColumns=True,
        )
        flowlet_window = Window.partitionBy(*FLOW_KEY, "session")
        is_new = col("cell").isNotNull()
        flowlet_totals = {
            name: F.sum(name).over(flowlet_window)
            for name in ("packet_count", "total_bytes")
        }
        # The first span of a flowlet becomes the merged row, and the other stored spans in it are deleted.
        changes = (
            with_session_number(spans, FLOW_KEY, gap_us, ties=["cell"])
            .withColumns(
                {**flowlet_totals, "end_us": F.max("end_us").over(flowlet_window)}
            )
            .withColumn("changed", bool_or(is_new).over(flowlet_window))
            .filter(col("changed") & (col("opens") | ~is_new))
        )
        table.upsert(changes.withColumn("removed", ~col("opens")), batch_id)

    def select_outbound(df: DataFrame) -> DataFrame:
        return df.filter(is_outbound() & in_flow()).select(
            *FLOW_KEY, to_microseconds().alias("us"), "total_length"
        )

    return _build_row_report(packets, select_outbound, write_batch, table)


def live_traffic_trend(
    packets: PacketStream, output: str, buckets: int = NUM_BUCKETS
) -> LiveReport:
    """Build a report of packets and bytes per second and direction, deduplicating frames however late they recur.

    The stream is stateless. Frames already counted are stored in a table hashed into ``buckets`` by capture file,
    which a batch reads only if one of its files has been seen before.
    """
    spark = packets.sparkSession
    empty_frames = empty_table(spark, PACKET_SCHEMA).select(
        *FRAME_KEY, "timestamp_seconds", "capture_direction", "total_length"
    )
    trend_key = ["bucket_start", "capture_direction"]
    file_key = ["capture_file"]
    schema = build_schema(
        bucket_start=LONG, capture_direction=TEXT, packet_count=LONG, total_bytes=LONG
    )
    table = UpsertTable(spark, output, schema, trend_key)
    seen_frames = UpsertTable(
        spark, f"{output}/frames", empty_frames.schema, [], file_key, buckets
    )
    seen_files = UpsertTable(
        spark,
        f"{output}/files",
        empty_frames.select(*file_key).schema,
        [],
        file_key,
        buckets,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        known_files = scratch_table(seen_files.read(batch_id, like=batch_df))
        known_frames = (
            batch_df.limit(0)
            if known_files.isEmpty()
            else seen_frames.read(batch_id, like=known_files)
        )
        new_frames = scratch_table(batch_df.subtract(known_frames))
        deltas = (
            new_frames.withColumn(
                "bucket_start", floor_div(to_microseconds(), MICROS_PER_SECOND)
            )
            .groupBy(*trend_key)
            .agg(*volume_aggregates())
        )
        in_batch_range = col("bucket_start").between(
            *deltas.agg(F.min("bucket_start"), F.max("bucket_start")).first()
        )
        totals = deltas.unionByName(
            table.read(batch_id, where=in_batch_range).join(
                deltas, "bucket_start", "left_semi"
            )
        )
        run_concurrently(
            spark,
            lambda: seen_frames.upsert(new_frames, batch_id),
            lambda: seen_files.upsert(
                new_frames.select(*file_key).subtract(known_files), batch_id
            ),
            lambda: table.upsert(
                totals.groupBy(*trend_key).agg(*volume_rollup_aggregates()), batch_id
            ),
        )

    return _build_row_report(
        packets, lambda df: df.select(*empty_frames.columns), write_batch, table
    )


def live_unanswered_syns(
    packets: PacketStream,
    ports: DataFrame,
    links: DataFrame,
    output: str,
    patience_us: int = MICROS_PER_SECOND,
) -> LiveReport:
    """Build a report of inbound SYNs with no outbound SYN-ACK on the same port within the ``patience_us`` timeout.

    An alert is retracted if its SYN-ACK arrives in a later batch. State is keyed by connection and timeout-sized
    time slice, so a SYN only needs checking against the last SYN-ACK in its own slice and the first in the next.
    """
    connection_fields = {"port_id": LONG} | {
        name: PACKET_SCHEMA[name].dataType for name in ENDPOINT_COLUMNS
    }
    table = UpsertTable(
        packets.sparkSession,
        output,
        build_schema(**connection_fields, syn_us=LONG),
        [*connection_fields, "syn_us"],
    )
    event_us = col("us")
    syn_us = col("syn_us")
    is_response = is_outbound()

    def aggregate_handshakes(df: DataFrame) -> DataFrame:
        handshake_packets = df.filter(
            in_tcp_flow() & ((is_inbound() & is_syn()) | (is_response & is_syn_ack()))
        )
        edge_packets = at_edge(handshake_packets, ports, links).select(
            "port_id",
            *request_flow_key(is_inbound()),
            "capture_direction",
            to_microseconds().alias("us"),
        )
        return (
            assign_overlapping_slices(
                edge_packets,
                "us",
                patience_us + 1,
                behind=when(is_response, patience_us).otherwise(0),
            )
            .groupBy(*connection_fields, SLICE_COLUMN)
            .agg(
                collect_set(when(~is_response, event_us)).alias("requests"),
                F.max(when(is_response & ~col("is_copy"), event_us)).alias(
                    "last_answer"
                ),
                F.min(when(col("is_copy"), event_us)).alias("next_answer"),
            )
        )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        is_answered = (col("last_answer") >= syn_us) | (
            col("next_answer") <= syn_us + patience_us
        )
        table.upsert(
            updates.withColumn("syn_us", explode("requests")).withColumn(
                "removed", is_answered
            ),
            batch_id,
        )

    merge_exprs = [
        array_distinct(flatten(collect_list("requests"))).alias("requests"),
        F.max("last_answer").alias("last_answer"),
        F.min("next_answer").alias("next_answer"),
    ]
    return _build_totals_report(
        packets,
        RunningTotals(
            aggregate_handshakes,
            [*connection_fields, SLICE_COLUMN],
            merge_exprs,
            grows=True,
        ),
        write_batch,
        table,
    )
