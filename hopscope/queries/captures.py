"""Queries over binary captures, from raw frames to application protocols."""

from pyspark.sql import DataFrame, SparkSession

from hopscope.operators import decoding, dissection
from hopscope.operators.connections import decode_captures
from hopscope.schemas import ENDPOINT_COLUMNS, FRAME_KEY
from hopscope.sources.captures import format_frame_dump, frame_times, read_frames
from hopscope.sources.tables import read_archived_captures


def pcap_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per frame in the pcap files."""
    return format_frame_dump(
        read_frames(read_archived_captures(spark, data_dir), "pcap", spread=False)
    )


def pcapng_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per frame in the pcapng files."""
    return format_frame_dump(
        read_frames(read_archived_captures(spark, data_dir), "pcapng", spread=False)
    )


def capture_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's time relative to the start of its file and to the earliest frame across all files."""
    return frame_times(
        read_frames(read_archived_captures(spark, data_dir), spread=False)
    )


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the protocol, addresses, transport ports and payload size of each frame."""
    decoded = decoding.decode_frames(
        read_frames(read_archived_captures(spark, data_dir))
    )
    return decoded.select(
        *FRAME_KEY, "total_length", "protocol", *ENDPOINT_COLUMNS, "payload_length"
    )


def decode_tcp_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the flags, raw seq/ack numbers, raw window size and options of each TCP segment."""
    return decoding.decode_tcp_segments(
        read_frames(read_archived_captures(spark, data_dir))
    ).select(
        *FRAME_KEY,
        "tcp_flags",
        "raw_seq",
        "raw_ack",
        "raw_window",
        "mss",
        "sack_perm",
        "tsval",
        "tsecr",
        "window_scale"
    )


def relative_tcp_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TCP segment's seq/ack numbers relative to the connection start, and its scaled window size."""
    segments = decode_captures(read_archived_captures(spark, data_dir)).filter(
        "protocol = 'TCP'"
    )
    return segments.select(*FRAME_KEY, "seq", "ack", "window_size")


def dissect_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's highest-layer protocol, such as HTTP, TLS or DNS, with a description."""
    packets = decode_captures(
        read_archived_captures(spark, data_dir), dissection.with_applications
    )
    return dissection.dissect_applications(packets)
