"""Post-load audit summaries, computed from the stored rows rather than from counts reported by the loader."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    split_part,
    struct,
    when,
)

from hopscope.functions.arithmetic import sum_or_zero
from hopscope.functions.packets import (
    capture_port_id,
    in_flow,
    is_inbound,
    is_outbound,
    volume_aggregates,
)
from hopscope.ingest.conversion import dump_file_name
from hopscope.operators.network import explode_link_ports, get_named_ports
from hopscope.schemas import ENDPOINT_COLUMNS
from hopscope.sources.store import Store


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("timestamp_seconds").alias("first_ts"),
        F.max("timestamp_seconds").alias("last_ts"),
    ]


def summarize_ports(store: Store) -> DataFrame:
    """Return the link type and stored packet and byte counts for every port, including idle ports."""
    link_types = (
        explode_link_ports(store.table("links"))
        .groupBy("port_id")
        .agg(min_by("link_type", "id").alias("link_type"))
    )
    traffic = (
        store.packets()
        .groupBy(capture_port_id().alias("port_id"))
        .agg(
            count_if(is_inbound()).alias("packets_in"),
            count_if(is_outbound()).alias("packets_out"),
            F.sum("total_length").alias("total_bytes"),
        )
    )
    return (
        get_named_ports(store.table("ports"), store.table("switches"))
        .join(link_types, "port_id", "left")
        .join(traffic, "port_id", "left")
        .select(
            "switch_name",
            "port_number",
            "port_id",
            "link_type",
            "packets_in",
            "packets_out",
            "total_bytes",
        )
        .fillna(0)
    )


def summarize_files(store: Store) -> DataFrame:
    """Return the capture point, traffic volume and time range of every file with stored rows."""
    per_file = store.packets().groupBy(
        "capture_file", "capture_direction", capture_port_id().alias("port_id")
    )
    return per_file.agg(*volume_aggregates(), *_time_range_aggregates())


def summarize_file_jobs(store: Store) -> DataFrame:
    """Return each non-empty file's load job and the metrics affected by load options: time range and flag counts."""
    jobs = store.stored_files().groupBy("file_name").agg(max_by("loaded_by", "load"))
    syn_ack_count = count_if(col("tcp_flags") == "[SYN, ACK]").alias("syn_ack_count")
    sack_count = count_if("sack_perm").alias("sack_count")
    per_file = store.packets().groupBy("capture_file")
    file_stats = per_file.agg(
        count("*").alias("packet_count"),
        *_time_range_aggregates(),
        syn_ack_count,
        sack_count
    )
    return jobs.toDF("capture_file", "loaded_by").join(file_stats, "capture_file")


def summarize_protocols(store: Store, dump_lines: DataFrame) -> DataFrame:
    """Return the stored volume and flow count per file and protocol, with the matching dump line count."""
    flow_count = count_distinct(when(in_flow(), struct(*ENDPOINT_COLUMNS))).alias(
        "flow_count"
    )
    protocol_stats = (
        store.packets()
        .groupBy("capture_file", "protocol")
        .agg(
            *volume_aggregates(),
            sum_or_zero("payload_length").alias("payload_bytes"),
            flow_count
        )
    )
    line_counts = dump_lines.groupBy(
        "file_name", split_part("line", lit(" "), lit(6)).alias("protocol")
    ).count()
    joined = protocol_stats.withColumn(
        "file_name", dump_file_name("capture_file")
    ).join(line_counts, ["file_name", "protocol"], "left")
    return joined.select(
        *protocol_stats.columns, coalesce("count", lit(0)).alias("lines_written")
    )


def summarize_file_statuses(store: Store) -> DataFrame:
    """Return the latest status and stored volume of every attempted file."""
    payload_bytes = sum_or_zero("payload_length").alias("payload_bytes")
    file_stats = (
        store.packets().groupBy("capture_file").agg(*volume_aggregates(), payload_bytes)
    )
    statuses = store.statuses().select(col("file_name").alias("capture_file"), "status")
    return statuses.join(file_stats, "capture_file", "left").fillna(0)


def summarize_file_changes(store: Store, since_load: int) -> DataFrame:
    """Classify each file as kept, added or replaced after ``since_load``, with its row counts before and after."""
    is_earlier_load = col("load") <= since_load
    action = (
        when(bool_and(is_earlier_load), "kept")
        .when(bool_or(is_earlier_load), "replaced")
        .otherwise("added")
    )
    changes = (
        store.stored_files()
        .groupBy(col("file_name").alias("capture_file"))
        .agg(
            action.alias("action"),
            max_by("rows_loaded", when(is_earlier_load, col("load"))).alias(
                "rows_before"
            ),
        )
    )
    file_stats = (
        store.packets()
        .groupBy("capture_file")
        .agg(*volume_aggregates())
        .toDF("capture_file", "rows_after", "bytes_after")
    )
    return changes.join(file_stats, "capture_file", "left").fillna(0)
