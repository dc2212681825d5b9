"""Merge per-port captures into one time-ordered pcapng file per switch and day, for use in a packet viewer.

Frames are sorted and encoded in balanced range partitions across all cores, regardless of skew by switch or timestamp.
Only the final concatenation of a file's parts runs in a single task.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    date_from_unix_date,
    least,
    lit,
    regexp_extract,
    row_number,
    struct,
    when,
)

from hopscope.functions import blocks
from hopscope.functions.arithmetic import floor_div
from hopscope.functions.names import CAPTURE_SUFFIXES
from hopscope.functions.packets import port_label
from hopscope.ingest.screening import (
    capture_reject_reason,
    validate_file_names,
    with_capture_port,
)
from hopscope.plans.crowding import lookup_join
from hopscope.plans.lineage import fresh_path, scratch_table
from hopscope.plans.shaping import run_concurrently, union_all
from hopscope.sources.captures import read_frames, unpack_captures
from hopscope.sources.containers import NS_PER_SECOND
from hopscope.sources.folders import FileSet, list_files
from hopscope.sources.storage import replace_folder, write_files_in_ranges

MERGED_FOLDER = "captures"
MERGED_SUFFIX = ".pcapng"
REJECTS_TABLE = "rejects.parquet"
SECONDS_PER_DAY = 86_400
SWITCH_DAY_KEY = ("switch_name", "day")
INTERFACE_KEY = (*SWITCH_DAY_KEY, "port_number", "capture_direction", "link_layer")
SECTION, INTERFACES, FRAMES = range(3)


def _read_validated_frames(
    files: FileSet, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Read all frames with their interface key, setting ``reason`` for rejected files and invalid frame timestamps."""
    unpacked = unpack_captures(
        validate_file_names(files.locations(), ports, switches), workload=files.workload
    )
    frames = union_all([df for df in unpacked if df is not None]).withColumnRenamed(
        "capture_file", "file_name"
    )
    is_missing_timestamp = col("packet_number").isNotNull() & col("epoch_ns").isNull()
    return (
        with_capture_port(frames, ports, switches)
        .withColumn(
            "reason",
            coalesce(capture_reject_reason(), when(is_missing_timestamp, "bad_time")),
        )
        .withColumn(
            "day",
            floor_div(
                col("epoch_ns").cast("decimal(20,0)"), SECONDS_PER_DAY * NS_PER_SECOND
            ),
        )
        .select(
            *INTERFACE_KEY,
            "file_name",
            "packet_number",
            "epoch_ns",
            "stated_length",
            "frame",
            "reason",
        )
    )


def _pieces(
    rows: DataFrame, content: Column, *position: Column | int | str
) -> DataFrame:
    day = date_from_unix_date(col("day").cast("int")).cast("string")
    sort_key = struct(*map(lit, position)).cast(
        "struct<kind: int, at: bigint, source: string, number: bigint>"
    )
    file_name = concat("switch_name", lit("_"), day, lit(MERGED_SUFFIX))
    return rows.select(
        file_name.alias("file_name"),
        sort_key.alias("position"),
        content.alias("content"),
    )


def _build_merged_blocks(frames: DataFrame) -> DataFrame:
    """Build the pcapng blocks of all merged files, in the schema that :func:`write_files_in_ranges` expects."""
    join_key = struct(*INTERFACE_KEY).alias("interface")
    interface_id = col("number")
    index_in_file = (
        row_number().over(Window.partitionBy(*SWITCH_DAY_KEY).orderBy(*INTERFACE_KEY))
        - 1
    )
    interfaces = scratch_table(
        frames.select(*INTERFACE_KEY).distinct().withColumn("number", index_in_file)
    )
    interface_lookup = interfaces.select(join_key, "number")
    frames_with_interface = lookup_join(
        frames.select("*", join_key),
        interface_lookup,
        "interface",
        interfaces.count(),
        "packet_number",
    )
    # pcapng timestamps are unsigned, so before 1970 they are measured from the start of their day.
    offset_seconds = least("day", lit(0)) * SECONDS_PER_DAY
    ticks = col("epoch_ns") - offset_seconds.cast("decimal(20,0)") * NS_PER_SECOND
    interface_block = blocks.encode_interface_block(
        concat_ws("_", port_label(), "capture_direction"),
        col("link_layer"),
        offset_seconds,
    )
    packet_block = blocks.encode_packet_block(
        interface_id, ticks, col("stated_length"), col("frame")
    )
    return union_all(
        [
            _pieces(
                interfaces.filter(interface_id == 0),
                blocks.encode_section_header_block(),
                SECTION,
                0,
                "",
                0,
            ),
            _pieces(interfaces, interface_block, INTERFACES, 0, "", interface_id),
            _pieces(
                frames_with_interface,
                packet_block,
                FRAMES,
                *map(col, ("epoch_ns", "file_name", "packet_number")),
            ),
        ]
    )


def merge_captures(
    capture_dir: str, output: str, ports: DataFrame, switches: DataFrame
) -> None:
    """Write ``<output>/captures/<switch>_<day>.pcapng`` from all frames of the captures that pass load validation.

    Days are UTC. Frames are sorted by timestamp, file name and packet number. Each keeps its bytes, original length,
    nanosecond timestamp and link type, on an interface named like ``s1-eth2_in``. ``rejects.parquet`` in the same
    folder lists rejected captures and any frame whose timestamp overflows 64 bits.

    An existing folder is replaced only after the new one is fully written, and is moved to ``<output>/_history``.
    """
    spark = ports.sparkSession
    files = list_files(spark, capture_dir, CAPTURE_SUFFIXES)
    frames = scratch_table(_read_validated_frames(files, ports, switches))
    merged_blocks = _build_merged_blocks(
        frames.filter("reason IS NULL AND packet_number IS NOT NULL")
    )
    rejects = (
        frames.filter("reason IS NOT NULL")
        .select("file_name", "packet_number", "reason")
        .distinct()
    )

    def write_outputs(folder: str) -> None:
        write_merged_files = partial(
            write_files_in_ranges,
            merged_blocks,
            folder,
            fresh_path(spark, "parts"),
            files.workload.tasks,
        )
        run_concurrently(
            spark,
            write_merged_files,
            partial(rejects.write.parquet, f"{folder}/{REJECTS_TABLE}"),
        )

    replace_folder(
        spark, f"{output}/{MERGED_FOLDER}", f"{output}/_history", write_outputs
    )


def read_merged_frames(spark: SparkSession, output: str) -> DataFrame:
    """Read the merged files, returning each frame's number, interface, timestamp, lengths and checksum."""
    files = list_files(spark, f"{output}/{MERGED_FOLDER}", [MERGED_SUFFIX])
    switch, day = (
        regexp_extract("capture_file", r"(?s)(.*)_([-0-9]+)\.", group)
        for group in (1, 2)
    )
    return read_frames(files.locations()).select(
        switch.alias("switch_name"),
        day.cast("date").alias("capture_day"),
        col("packet_number").alias("frame_number"),
        *(
            "interface_name",
            "epoch_ns",
            "link_layer",
            "captured_length",
            "total_length",
        ),
        crc32("frame").alias("frame_crc32"),
    )
