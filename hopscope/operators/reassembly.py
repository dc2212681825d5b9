"""Reassemble TCP byte streams from retransmitted, overlapping and out-of-order segments.

A stream is one direction of a connection within one capture, with 1-based byte positions. Positions are computed
per run of frames and bytes are assembled in fixed-size blocks, so no task holds more than one block of a stream.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    desc,
    explode,
    first,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    pandas_udf,
    pmod,
    sequence,
    when,
)

from hopscope.functions.arithmetic import floor_div
from hopscope.functions.wire import SEQUENCE_SPACE
from hopscope.operators.decoding import captured_payload, decode_tcp_segments
from hopscope.plans.lineage import scratch_table
from hopscope.plans.streamed import map_sorted_rows
from hopscope.schemas import ENDPOINT_COLUMNS
from hopscope.sources.captures import FRAMES_PER_RUN

STREAM_KEYS = ("capture_file", *ENDPOINT_COLUMNS)
STREAM_KEY_SCHEMA = "capture_file string, src_ip string, dst_ip string, src_l4_port int, dst_l4_port int"
CHUNK_SCHEMA = f"{STREAM_KEY_SCHEMA}, position long, content binary, frame_offsets array<int>, frame_times array<long>"
BLOCK_BYTES = 2**18
RANGE_BYTES = 2**24
MISSING_TIMESTAMP = -(2**63)
# The CRC-32 polynomial and x^8 (a one-byte shift), both bit-reflected: the lowest power is in the highest bit.
CRC_POLYNOMIAL, ONE_BYTE_ON = 0xEDB88320, 1 << 23

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_payload_segments(frames: DataFrame) -> DataFrame:
    """Materialize each TCP segment's stream keys, timestamp, raw sequence number and ``content`` in a scratch table."""
    columns = (
        "packet_number",
        "epoch_ns",
        "is_syn",
        "raw_seq",
        captured_payload().alias("content"),
    )
    return scratch_table(
        decode_tcp_segments(frames)
        .select(*STREAM_KEYS, *columns)
        .withColumn("length", F.length("content"))
    )


def _sequence_delta(number: str, before: Column) -> Column:
    """Return the shortest signed distance between two wrapping sequence numbers. Ties are positive."""
    half_space = SEQUENCE_SPACE // 2
    return half_space - pmod(half_space - (col(number) - before), lit(SEQUENCE_SPACE))


def _with_position(segments: DataFrame) -> DataFrame:
    """Add the ``position`` of each segment's first byte, accounting for sequence number wraparound."""
    run_window = Window.partitionBy(*STREAM_KEYS, "run").orderBy("packet_number")
    stream_window = Window.partitionBy(*STREAM_KEYS).orderBy("run")
    with_deltas = segments.withColumn(
        "run", floor_div(col("packet_number"), FRAMES_PER_RUN)
    ).withColumn(
        "step",
        coalesce(_sequence_delta("raw_seq", lag("raw_seq").over(run_window)), lit(0)),
    )
    boundary_delta = coalesce(
        _sequence_delta("first_seq", lag("last_seq").over(stream_window)),
        (~col("opens_with_syn")).cast("long"),
    )
    run_starts = (
        with_deltas.groupBy(*STREAM_KEYS, "run")
        .agg(
            min_by("raw_seq", "packet_number").alias("first_seq"),
            max_by("raw_seq", "packet_number").alias("last_seq"),
            min_by("is_syn", "packet_number").alias("opens_with_syn"),
            F.sum("step").alias("way_through"),
        )
        .withColumn("way", boundary_delta + col("way_through"))
        .select(
            *STREAM_KEYS,
            "run",
            (F.sum("way").over(stream_window) - col("way_through")).alias("run_start"),
        )
    )
    return (
        with_deltas.withColumn(
            "position", F.sum("step").over(run_window) + col("is_syn").cast("int")
        )
        .join(run_starts, [*STREAM_KEYS, "run"])
        .withColumn("position", col("position") + col("run_start"))
    )


def _assemble_blocks(segments: Iterable[tuple], block_bytes: int) -> Iterator[tuple]:
    """Yield each block's contiguous chunks. Segments must be sorted latest first, so the earliest frame wins overlaps."""
    content, timestamps, filled = (
        np.zeros(block_bytes + 1, dtype) for dtype in (np.uint8, np.int64, bool)
    )
    for (*stream_key, block), block_segments in groupby(
        segments, itemgetter(*range(len(STREAM_KEYS) + 1))
    ):
        block_start, max_end = block * block_bytes + 1, 0
        for *_, position, epoch_ns, payload in block_segments:
            start = max(position - block_start, 0)
            end = min(position - block_start + len(payload), block_bytes)
            content[start:end] = np.frombuffer(
                payload, np.uint8, end - start, block_start + start - position
            )
            timestamps[start:end], filled[start:end] = (
                MISSING_TIMESTAMP if epoch_ns is None else epoch_ns
            ), True
            max_end = max(max_end, end)
        for start, end in (
            np.flatnonzero(np.diff(filled[: max_end + 1], prepend=False))
            .reshape(-1, 2)
            .tolist()
        ):
            chunk_timestamps = timestamps[start:end]
            offsets = np.flatnonzero(
                np.append(True, chunk_timestamps[1:] != chunk_timestamps[:-1])
            )
            frame_times = [
                None if ts == MISSING_TIMESTAMP else ts
                for ts in chunk_timestamps[offsets].tolist()
            ]
            yield *stream_key, block_start + start, content[
                start:end
            ].tobytes(), offsets.tolist(), frame_times
        filled[:max_end] = False


def reassemble_streams(
    segments: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Reassemble each stream's captured bytes into deduplicated ``content`` chunks with their ``position``.

    Where segments from :func:`extract_payload_segments` overlap, the lowest frame number takes precedence. A chunk
    ends at a gap or block boundary. ``frame_times`` holds the arrival time of the bytes starting at each of
    ``frame_offsets``.
    """
    position = col("position")
    last_position = col("position") + col("length") - 1
    block_ids = sequence(
        *(
            floor_div(greatest(bound, lit(1)) - 1, block_bytes)
            for bound in (position, last_position)
        )
    )
    block_segments = (
        _with_position(segments)
        .where((col("length") > 0) & (last_position >= 1))
        .withColumn("block", explode(block_ids))
    )
    return map_sorted_rows(
        block_segments,
        [*STREAM_KEYS, "block"],
        desc("packet_number"),
        ["position", "epoch_ns", "content"],
        lambda rows: _assemble_blocks(rows, block_bytes),
        CHUNK_SCHEMA,
    )


def _crc_multiply(left: np.ndarray | int, right: int) -> np.ndarray | int:
    product = 0
    for bit in reversed(range(32)):
        product = product ^ (left >> bit & 1) * right
        right = right >> 1 ^ (right & 1) * CRC_POLYNOMIAL
    return product


def _crc_contribution(crc: pd.Series, bytes_after: pd.Series) -> pd.Series:
    """Return each chunk's contribution to the combined CRC, which is the XOR of all contributions."""
    contribution = crc.to_numpy()
    shift_bytes = bytes_after.to_numpy()
    factor = ONE_BYTE_ON
    while shift_bytes.any():
        contribution = np.where(
            shift_bytes & 1, _crc_multiply(contribution, factor), contribution
        )
        shift_bytes = shift_bytes >> 1
        factor = _crc_multiply(factor, factor)
    return pd.Series(contribution)


def _merge_stream_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """Merge partial stream summaries into one row per key.

    Each part spans ``[position, end)`` and holds ``length`` bytes with checksum ``crc``. ``gaps`` counts its internal
    gaps, and ``unbroken`` counts the contiguous bytes before the first gap.
    """
    position_window = Window.partitionBy(*keys).orderBy("position")
    unbounded_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = col("position")
    length = col("length")
    cumulative_length = F.sum("length").over(position_window)
    layout_columns = {
        "follows_gap": position > lag("end").over(position_window),
        "is_unbroken": position - first("position").over(position_window)
        == cumulative_length - length,
        "bytes_after": F.sum("length").over(unbounded_window) - cumulative_length,
    }
    return (
        parts.withColumns(layout_columns)
        .withColumn(
            "share", pandas_udf(_crc_contribution, "long")("crc", "bytes_after")
        )
        .groupBy(*keys)
        .agg(
            F.min("position").alias("position"),
            F.max("end").alias("end"),
            F.sum("length").alias("length"),
            bit_xor("share").alias("crc"),
            (F.sum("gaps") + count_if("follows_gap")).alias("gaps"),
            F.sum(when(col("is_unbroken"), col("unbroken"))).alias("unbroken"),
        )
    )


def summarize_streams(
    segments: DataFrame, chunks: DataFrame, stretch_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return each stream's payload segment count, gap count, total bytes, bytes before the first gap and CRC-32.

    Chunks are pre-aggregated in ranges of ``stretch_bytes``, so a stream's final task sees only one row per range.
    """
    position = col("position")
    length = F.length("content")
    parts = chunks.withColumns(
        {
            "end": position + length,
            "length": length,
            "crc": crc32("content"),
            "gaps": lit(0),
            "unbroken": length,
        }
    )
    range_summaries = _merge_stream_parts(
        parts.withColumn("stretch", floor_div(position, stretch_bytes)),
        *STREAM_KEYS,
        "stretch",
    )
    stream_summaries = _merge_stream_parts(range_summaries, *STREAM_KEYS).select(
        *STREAM_KEYS,
        (col("gaps") + (position > 1).cast("int")).alias("gap_count"),
        col("length").alias("stream_bytes"),
        when(position == 1, col("unbroken")).otherwise(0).alias("contiguous_bytes"),
        col("crc").alias("content_crc32"),
    )
    segment_counts = (
        segments.where("length > 0")
        .groupBy(*STREAM_KEYS)
        .agg(count("*").alias("segment_count"))
    )
    return segment_counts.join(stream_summaries, list(STREAM_KEYS))


def reverse_stream_keys(rows: DataFrame) -> DataFrame:
    """Swap the source and destination addresses and ports, and rename ``capture_file`` to ``reply_file``."""
    rename_map = dict(
        zip(
            STREAM_KEYS,
            ("reply_file", "dst_ip", "src_ip", "dst_l4_port", "src_l4_port"),
        )
    )
    return rows.toDF(*(rename_map.get(name, name) for name in rows.columns))


def with_reply_file(streams: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add the ``reply_file`` containing the reverse stream: the same file, else the first by name, else null."""
    replies = reverse_stream_keys(chunks.select(*STREAM_KEYS).distinct())
    return (
        streams.join(
            replies.withColumn("capture_file", col("reply_file")),
            list(STREAM_KEYS),
            "left",
        )
        .join(
            replies.groupBy(*ENDPOINT_COLUMNS).agg(
                F.min("reply_file").alias("first_file")
            ),
            list(ENDPOINT_COLUMNS),
            "left",
        )
        .withColumn("reply_file", coalesce("reply_file", "first_file"))
        .drop("first_file")
    )
