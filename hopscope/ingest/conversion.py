"""Convert binary captures into text dumps of packet summary lines, for human readers and downstream tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, left, length, lit, when

from hopscope.functions.arithmetic import floor_div, sum_or_zero
from hopscope.functions.names import CAPTURE_SUFFIXES, DUMP_SUFFIX, has_suffix
from hopscope.operators.connections import decode_captures
from hopscope.operators.dissection import (
    highest_protocol,
    format_summary_line,
    with_applications,
    with_messages,
)
from hopscope.operators.summaries import parse_lines
from hopscope.plans.lineage import fresh_path
from hopscope.sources.folders import FileSet, list_files
from hopscope.sources.storage import make_folder, write_named_files

LINES_PER_PART = 2**18


def dump_file_name(capture_col: str) -> Column:
    """Return the dump file name for the capture file name in column ``capture_col``."""
    return concat(capture_col, lit(DUMP_SUFFIX))


def get_converted_captures(dump_names_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each capture that has a dump in ``dump_names_df``."""
    dumps_df = (
        dump_names_df.select("file_name")
        .filter(has_suffix("file_name", [DUMP_SUFFIX]))
        .distinct()
    )
    return dumps_df.select(
        left("file_name", length("file_name") - len(DUMP_SUFFIX)).alias("file_name")
    )


def get_unconverted_captures(
    listing_df: DataFrame, dump_names_df: DataFrame
) -> DataFrame:
    """Return the listed captures that have no dump yet. Matching is by file name only, so a stale dump also counts."""
    captures_df = listing_df.filter(has_suffix("file_name", CAPTURE_SUFFIXES))
    return captures_df.join(
        get_converted_captures(dump_names_df), "file_name", "left_anti"
    )


def build_dump_chunks(captures: FileSet, applications: bool = False) -> DataFrame:
    """Build the dump lines for valid captures, in the schema that :func:`write_named_files` expects."""
    dissect_fn = with_applications if applications else with_messages
    protocol = highest_protocol() if applications else col("protocol")
    packets_df = decode_captures(
        captures.locations().withColumn("is_wanted", lit(True)),
        dissect_fn,
        captures.workload,
    )
    line = when(
        protocol.isNotNull(), concat(format_summary_line(protocol), lit("\n"))
    ).otherwise("")
    return packets_df.filter(col("state") == "ok").select(
        dump_file_name("capture_file").alias("file_name"),
        when(col("is_outsized"), floor_div(col("packet_number"), LINES_PER_PART)).alias(
            "part"
        ),
        col("packet_number").alias("position"),
        line.cast("binary").alias("content"),
    )


def write_new_dumps(
    captures: FileSet, dump_dir: str, applications: bool = False
) -> FileSet:
    """Write ``<capture>.txt``, with one line per Ethernet frame, for each valid capture that has no dump yet.

    If ``applications`` is set, a frame with an application-layer payload is labeled with that protocol and shows the
    application message instead of the transport header. Returns the captures that had no dump.
    """
    spark = captures.listing.sparkSession
    make_folder(spark, dump_dir)
    pending_captures = captures.without(
        get_converted_captures(list_files(spark, dump_dir, [DUMP_SUFFIX]).listing)
    )
    write_named_files(
        build_dump_chunks(pending_captures, applications),
        dump_dir,
        fresh_path(spark, "dump-parts"),
    )
    return pending_captures


def convert_captures(
    spark: SparkSession, capture_dir: str, dump_dir: str, applications: bool = False
) -> DataFrame:
    """Convert the captures that have no dump yet. A failed conversion writes no dump, so the next run retries it.

    Returns one row per attempted capture, with the line count and total frame bytes read back from its ``dump_file``.
    """
    pending_captures = write_new_dumps(
        list_files(spark, capture_dir, CAPTURE_SUFFIXES), dump_dir, applications
    )
    expected_df = pending_captures.listing.select(
        "file_name", dump_file_name("file_name")
    ).toDF("capture_file", "file_name")
    dump_stats_df = (
        parse_lines(
            list_files(spark, dump_dir, [DUMP_SUFFIX]).only(expected_df).lines()
        )
        .groupBy(col("file_name").alias("dump_file"))
        .agg(
            count("line").alias("lines_written"),
            sum_or_zero("total_length").alias("total_bytes"),
        )
    )
    return (
        expected_df.join(dump_stats_df, col("file_name") == col("dump_file"), "left")
        .drop("file_name")
        .fillna(0)
    )
