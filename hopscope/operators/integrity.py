"""Store integrity checks for duplicates, gaps and dangling references, since files enforce no key constraints."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    row_number,
)

from hopscope.functions.arithmetic import floor_div, floor_to_multiple, sum_or_zero
from hopscope.functions.packets import is_inbound, is_outbound
from hopscope.operators.network import explode_link_ports
from hopscope.plans.ordered import with_lag
from hopscope.plans.shaping import union_all
from hopscope.schemas import FRAME_KEY

FRAMES_PER_BLOCK = 64
FRAMES_PER_SLICE = 2**20
# Files with duplicates are broadcast as hash buckets, so the broadcast never exceeds this many integers.
FILE_BUCKETS = 2**22
MAC_ADDRESS_PATTERN = r"\A\p{XDigit}{2}(:\p{XDigit}{2}){5}\z"


def _aggregate_frame_blocks(packets: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by file and block of 64 frame numbers from ``block_start``, reducing the shuffle up to 64-fold.

    ``present`` is a bitmap of the frame numbers in the block, and ``repeats`` counts the duplicate rows.
    """
    frame_bit = expr(f"shiftleft(1L, int(pmod(packet_number, {FRAMES_PER_BLOCK})))")
    block_start = floor_to_multiple(col("packet_number"), FRAMES_PER_BLOCK).alias(
        "block_start"
    )
    return packets.groupBy("capture_file", block_start).agg(
        bit_or(frame_bit).alias("present"),
        (F.count("*") - bit_count(bit_or(frame_bit))).alias("repeats"),
        *aggregates,
    )


def mark_deduplicated(packets: DataFrame) -> DataFrame:
    """Mark a table, such as stored :func:`deduplicate_frames` output, as deduplicated so operators skip the check."""
    return packets.withMetadata("id", {"repaired": True})


def deduplicate_frames(packets: DataFrame) -> DataFrame:
    """Deduplicate packets by capture file and frame number, keeping the row with the lowest id.

    Few files are ever loaded twice. A first pass over the key columns finds them, and only their rows are shuffled.
    All other rows bypass the shuffle, and downstream filters are still pushed down to their scan.
    """
    if packets.schema["id"].metadata.get("repaired"):
        return packets
    file_bucket = pmod(F.hash("capture_file"), lit(FILE_BUCKETS))
    duplicate_buckets = broadcast(
        _aggregate_frame_blocks(packets)
        .filter("repeats > 0")
        .select(file_bucket.alias("bucket"))
        .distinct()
    )
    in_bucket = file_bucket == col("bucket")
    deduplicated = (
        packets.join(duplicate_buckets, in_bucket, "left_semi")
        .withColumn(
            "copy", row_number().over(Window.partitionBy(*FRAME_KEY).orderBy("id"))
        )
        .filter("copy = 1")
        .drop("copy")
    )
    return packets.join(duplicate_buckets, in_bucket, "left_anti").unionByName(
        deduplicated
    )


def summarize_repair(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each file's row count before a repair, and its row count, highest id and total bytes afterwards."""
    stats_before = before.groupBy("capture_file").agg(F.count("*").alias("rows_before"))
    stats_after = after.groupBy("capture_file").agg(
        F.count("*").alias("rows_after"),
        F.max("id").alias("highest_id"),
        sum_or_zero("total_length").alias("total_bytes"),
    )
    return stats_before.join(stats_after, "capture_file")


def find_capture_gaps(packets: DataFrame) -> DataFrame:
    """Find ranges of frame numbers missing from the store, between 1 and each file's highest frame number."""
    frame_numbers = expr(
        f"filter(sequence(block_start, block_start + {FRAMES_PER_BLOCK - 1}),"
        " number -> getbit(present, int(number - block_start)) = 1)"
    )
    highest_bit = F.length(F.bin("present")) - 1
    blocks = with_lag(
        _aggregate_frame_blocks(packets.filter("packet_number >= 1")).withColumn(
            "last", col("block_start") + highest_bit
        ),
        keys=["capture_file"],
        order=["block_start"],
        slice_of=floor_div(col("block_start"), FRAMES_PER_SLICE),
        value="last",
        name="last_before_block",
    )
    return (
        blocks.withColumn("number", frame_numbers)
        .withColumn(
            "previous", array_prepend("number", coalesce("last_before_block", lit(0)))
        )
        .select("capture_file", inline(arrays_zip("previous", "number")))
        .select(
            "capture_file",
            (col("previous") + 1).alias("first_missing"),
            (col("number") - 1).alias("last_missing"),
            (col("number") - col("previous") - 1).alias("missing_count"),
        )
        .filter("missing_count > 0")
    )


def _flag_unknown_ids(rows: DataFrame, column: str, reference: DataFrame) -> DataFrame:
    """Add an ``unknown_<column>`` flag that is true when ``column`` holds a non-null id missing from ``reference``."""
    ids = reference.select(col("id").alias(column), lit(True).alias("found"))
    is_unknown = col(column).isNotNull() & col("found").isNull()
    return (
        rows.join(ids, column, "left")
        .withColumn(f"unknown_{column}", is_unknown)
        .drop("found")
    )


def _summarize_checks(
    rows: DataFrame, rows_checked: Column, **violations: Column
) -> DataFrame:
    """Aggregate a table's violation counts and unpivot them into one row per check."""
    totals = rows.agg(
        rows_checked.alias("rows_checked"),
        *(count.alias(name) for name, count in violations.items()),
    )
    return totals.unpivot("rows_checked", list(violations), "check_name", "violations")


def _run_packet_checks(packets: DataFrame, ports: DataFrame) -> DataFrame:
    has_src = col("src_port_id").isNotNull()
    has_dst = col("dst_port_id").isNotNull()
    length = col("total_length")
    violation_conditions = {
        "packet_direction": ~(
            (is_outbound() & has_src & ~has_dst) | (is_inbound() & has_dst & ~has_src)
        ),
        "packet_port": col("unknown_src_port_id") | col("unknown_dst_port_id"),
        "packet_length": length.isNull()
        | (length < 0)
        | (length < col("payload_length")),
    }
    blocks = _aggregate_frame_blocks(
        _flag_unknown_ids(
            _flag_unknown_ids(packets, "src_port_id", ports), "dst_port_id", ports
        ),
        F.count("*").alias("rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ),
    )
    counts = {name: sum_or_zero(name) for name in violation_conditions}
    return _summarize_checks(
        blocks, sum_or_zero("rows"), packet_repeat=sum_or_zero("repeats"), **counts
    )


def check_store_integrity(
    packets: DataFrame,
    switches: DataFrame,
    ports: DataFrame,
    links: DataFrame,
    end_hosts: DataFrame,
) -> DataFrame:
    """Run nine database-style constraint checks and return the number of rows checked and violations for each."""
    linked_port_ids = (
        explode_link_ports(links).select(col("port_id").alias("id")).distinct()
    )
    port_checks = _summarize_checks(
        _flag_unknown_ids(
            _flag_unknown_ids(ports, "switch_id", switches), "id", linked_port_ids
        ),
        F.count("*"),
        port_switch=count_if("unknown_switch_id"),
        port_unlinked=count_if("unknown_id"),
    )
    link_checks = _summarize_checks(
        _flag_unknown_ids(
            _flag_unknown_ids(links, "port1_id", ports), "port2_id", ports
        ),
        F.count("*"),
        link_port=count_if(col("unknown_port1_id") | col("unknown_port2_id")),
        link_repeat=F.count("*") - count_distinct("port1_id", "port2_id"),
    )
    host_checks = _summarize_checks(
        end_hosts,
        F.count("*"),
        host_mac=count_if(~col("mac_address").rlike(MAC_ADDRESS_PATTERN)),
    )
    checks = union_all(
        [_run_packet_checks(packets, ports), port_checks, link_checks, host_checks]
    )
    return checks.select("check_name", "rows_checked", "violations")
