"""Validate dump lines and capture frames, so that each is accepted as a packet, rejected or skipped.

Both input types are normalized to one schema with a *validated* row per line or frame. A load's packets, rejects and
file statuses are all derived from these rows, so they are always consistent. An empty or rejected file is only
counted, and is represented by a summary row with its ``lines_read``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from hopscope.functions.names import (
    CAPTURE_SUFFIXES,
    DUMP_SUFFIX,
    has_suffix,
    extract_direction,
    extract_port_number,
    extract_switch_name,
)
from hopscope.functions.packets import is_inbound, is_outbound
from hopscope.operators.connections import decode_captures
from hopscope.operators.decoding import is_decodable
from hopscope.operators.dissection import highest_protocol, with_applications
from hopscope.operators.summaries import parse_lines
from hopscope.plans.shaping import filter_without_pushdown
from hopscope.schemas import PACKET_SCHEMA
from hopscope.sources.captures import read_frames, seconds_since
from hopscope.sources.folders import FileSet, Workload
from hopscope.sources.store import LOADED, LoadOptions

PACKET_VALUE_COLUMNS = [
    name for name in PACKET_SCHEMA.names if name not in ("id", "capture_file")
]
VALIDATION_COLUMNS = [
    "file_name",
    "file_reason",
    "lines_read",
    "is_packet",
    "line_number",
    "line",
    "reason",
]


def with_capture_port(
    df: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Add the capture point parsed from ``file_name``, its port id, and a ``file_reason`` if no port matches."""
    switch_ids = switches.groupBy(col("name").alias("switch_name")).agg(
        F.min("id").alias("switch_id")
    )
    port_ids = ports.groupBy("switch_id", "port_number").agg(
        F.min("id").alias("port_id")
    )
    port_id = col("port_id")
    has_valid_name = col("port_number").isNotNull()
    parsed_cols = {
        "switch_name": extract_switch_name("file_name"),
        "capture_direction": extract_direction("file_name"),
    }
    file_reason = when(~has_valid_name, "bad_file_name").when(
        port_id.isNull(), "unknown_port"
    )
    return (
        df.withColumn("port_number", extract_port_number("file_name"))
        .withColumns(
            {
                column: when(has_valid_name, value)
                for column, value in parsed_cols.items()
            }
        )
        .join(switch_ids, "switch_name", "left")
        .join(port_ids, ["switch_id", "port_number"], "left")
        .withColumns(
            {
                "file_reason": file_reason,
                "src_port_id": when(is_outbound(), port_id),
                "dst_port_id": when(is_inbound(), port_id),
            }
        )
    )


def attribute_files_to_ports(
    dumps: DataFrame, captures: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Resolve each dump and capture ``file_name`` to its capture point and report whether that port is known."""
    dump_names = (
        dumps.filter(has_suffix("file_name", [DUMP_SUFFIX]))
        .select("file_name")
        .distinct()
    )
    files = dump_names.union(
        captures.filter(has_suffix("file_name", CAPTURE_SUFFIXES)).select("file_name")
    )
    return with_capture_port(files, ports, switches).select(
        "file_name",
        coalesce("file_reason", lit("ok")).alias("status"),
        "switch_name",
        "port_number",
        "capture_direction",
        "src_port_id",
        "dst_port_id",
    )


def _validate_lines(lines: DataFrame, full_flags: bool) -> DataFrame:
    line, reason = col("line"), col("reason")
    validation_exprs = {
        "is_packet": line.isNotNull() & reason.isNull(),
        "line": when(reason.isNotNull(), line),
    }
    return (
        parse_lines(lines, full_flags)
        .withColumns(validation_exprs)
        .select(*VALIDATION_COLUMNS, *PACKET_VALUE_COLUMNS)
    )


def validate_file_names(
    files: DataFrame, ports: DataFrame, switches: DataFrame, *port_cols: str
) -> DataFrame:
    """Add ``port_cols`` and an ``is_wanted`` flag to ``files``, so readers only count the records of rejected files."""
    is_accepted = isnull("file_reason").alias("is_wanted")
    return with_capture_port(files, ports, switches).select(
        *files.columns, is_accepted, *port_cols
    )


def validate_dump_lines(
    lines: DataFrame, ports: DataFrame, switches: DataFrame, full_flags: bool = False
) -> DataFrame:
    """Validate dump lines without shuffling them. An invalid line is rejected, but the rest of its file still loads."""
    dumps = with_capture_port(
        lines.filter(has_suffix("file_name", [DUMP_SUFFIX])), ports, switches
    )
    accepted = dumps.filter("file_reason IS NULL").withColumn(
        "lines_read", isnotnull("line").cast("long")
    )
    rejected = dumps.filter("file_reason IS NOT NULL").groupBy(
        "file_name", "file_reason"
    )
    rejected_counts = rejected.agg(
        count("line").alias("lines_read"), lit(False).alias("is_packet")
    )
    return _validate_lines(accepted, full_flags).unionByName(
        rejected_counts, allowMissingColumns=True
    )


def validate_dump_files(
    files: FileSet, ports: DataFrame, switches: DataFrame, full_flags: bool = False
) -> DataFrame:
    """Validate the dumps in a folder. Names are checked first, so the reader never emits a rejected file's text."""
    port_cols = "file_reason", "capture_direction", "src_port_id", "dst_port_id"
    return _validate_lines(
        files.lines_of(validate_file_names(files.listing, ports, switches, *port_cols)),
        full_flags,
    )


def get_earliest_packet_ns(
    files: DataFrame, ports: DataFrame, switches: DataFrame
) -> int | None:
    """Return the minimum ``epoch_ns`` of the frames that would be loaded from these captures."""
    return (
        read_frames(validate_file_names(files, ports, switches))
        .filter(is_decodable())
        .agg(F.min("epoch_ns"))
        .first()[0]
    )


def capture_reject_reason() -> Column:
    """Return a capture's file-level reject reason, or null. Name and port errors take precedence over ``state``."""
    return coalesce("file_reason", when(col("state") != "ok", "bad_capture"))


def validate_captures(
    files: DataFrame,
    ports: DataFrame,
    switches: DataFrame,
    options: LoadOptions = LoadOptions(),
    workload: Workload | None = None,
) -> DataFrame:
    """Validate capture frames. A corrupt file is rejected entirely; non-Ethernet frames are skipped."""
    dissector = with_applications if options.applications else None
    decoded = decode_captures(
        validate_file_names(files, ports, switches), dissector, workload
    )
    if options.applications:
        decoded = decoded.withColumn("protocol", highest_protocol())
    if options.global_clock:
        decoded = decoded.withColumn(
            "timestamp_seconds", seconds_since(lit(options.origin_ns))
        )
    validation_exprs = {
        "file_reason": capture_reject_reason(),
        "lines_read": col("frame_count"),
        "is_packet": col("protocol").isNotNull(),
        "line_number": lit(None).cast("long"),
        "line": lit(None).cast("string"),
        "reason": lit(None).cast("string"),
    }
    frames_with_port = with_capture_port(
        decoded.withColumnRenamed("capture_file", "file_name"), ports, switches
    )
    return frames_with_port.withColumns(validation_exprs).select(
        *VALIDATION_COLUMNS, *PACKET_VALUE_COLUMNS
    )


def get_rejects(validated: DataFrame) -> DataFrame:
    """Return one row per rejected line and one per rejected file (line number 0), each with its ``reason``."""

    def null_if_file_rejected(col_name: str) -> Column:
        return when(col("file_reason").isNull(), col(col_name))

    reason = coalesce("file_reason", "reason")
    return (
        filter_without_pushdown(validated, reason.isNotNull())
        .select(
            "file_name",
            null_if_file_rejected("line_number").otherwise(0),
            null_if_file_rejected("line"),
            reason,
        )
        .toDF("file_name", "line_number", "line", "reason")
        .distinct()
    )


def get_file_statuses(validated: DataFrame) -> DataFrame:
    """Return each file's counts, checksum and ``status``: ``skipped`` (unknown port), ``failed`` or ``loaded``."""
    detail = col("detail")
    status = (
        when(detail.isNull(), LOADED)
        .when(detail == "unknown_port", "skipped")
        .otherwise("failed")
    )
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    hash_cols = [*PACKET_VALUE_COLUMNS, "line_number", "line"]
    row_hash = expr(
        "xxhash64({})".format(
            ", ".join(f"{name}, isnull({name})" for name in hash_cols)
        )
    )
    return (
        validated.groupBy("file_name", col("file_reason").alias("detail"))
        .agg(
            F.sum("lines_read").alias("lines_read"),
            count_if("is_packet").alias("rows_loaded"),
            bit_xor(when(col("file_reason").isNull(), row_hash).otherwise(0)).alias(
                "checksum"
            ),
        )
        .withColumn("status", status)
    )
