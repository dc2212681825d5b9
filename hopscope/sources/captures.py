"""Read binary capture files into DataFrames.

The input has one row per file: ``file_name``, ``size_bytes``, and either inline ``content`` or the parent ``folder``.
Files in a folder are streamed by the tasks, so they can be of any size. Large ``content`` values are also streamed,
via a temporary file on the executor. If the input sets ``is_wanted``, frames in unwanted or damaged files are
counted but not emitted.
"""

import io
import sys
import tempfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    lag,
    last,
    length,
    lit,
    lower,
    size,
    try_subtract,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from hopscope.functions.arithmetic import floor_div
from hopscope.functions.names import CAPTURE_SUFFIXES, has_suffix
from hopscope.plans.lineage import checkpoint_df, scratch_table
from hopscope.plans.streamed import iter_bounded_batches, split_binary_content
from hopscope.schemas import BOOLEAN, BYTES, INT, LONG, TEXT, build_schema
from hopscope.session import ARROW_BATCH_BYTES, limit_arrow_batch_size
from hopscope.sources.containers import (
    NS_PER_SECOND,
    CaptureFile,
    Frame,
    RecordPosition,
    get_frame_stats,
)
from hopscope.sources.folders import TASK_BYTES, Workload, explode_split_offsets
from hopscope.sources.storage import arrow_path

ROWS_PER_BATCH = 2_048
READ_BUFFER_BYTES = 2**18
# A file's state is only known at EOF. Files within both limits are buffered until then; larger files are read twice.
HELD_BYTES = 16 * 2**20
MAX_BUFFERED_FRAMES = 16_384
MOST_BYTES_PER_TASK = 256 * 2**20
FRAMES_PER_RUN = 4_096

CAPTURE_LISTING_SCHEMA = build_schema(
    capture_file=TEXT,
    size_bytes=LONG,
    container=TEXT,
    state=TEXT,
    frame_count=LONG,
    first_ns=LONG,
    last_ns=LONG,
)
FRAME_SCHEMA = build_schema(
    capture_file=TEXT,
    state=TEXT,
    frame_count=LONG,
    file_start_ns=LONG,
    packet_number=LONG,
    epoch_ns=LONG,
    link_layer=INT,
    total_length=LONG,
    frame=BYTES,
    interface_name=TEXT,
)
SPLIT_KEY_SCHEMA = build_schema(
    file_name=TEXT, size_bytes=LONG, folder=TEXT, is_wanted=BOOLEAN, start=LONG
)
RECORD_POSITION_SCHEMA = build_schema(offset=LONG, order=TEXT)
SPLIT_SCAN_SCHEMA = build_schema(
    entry=RECORD_POSITION_SCHEMA,
    exit=RECORD_POSITION_SCHEMA,
    frame_count=LONG,
    opens_section=BOOLEAN,
    declared=ArrayType(BYTES),
    borrowed=LONG,
)
SPLIT_SCHEMA = StructType(
    [*SPLIT_KEY_SCHEMA, *SPLIT_SCAN_SCHEMA, *build_schema(container=TEXT, state=TEXT)]
)
NULL_FRAME = (None,) * 7

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _iter_file_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield the rows of a batch as dicts, exposing ``content``, if present, as a zero-copy buffer."""
    for row_index, file in enumerate(
        batch.select(
            [name for name in batch.column_names if name != "content"]
        ).to_pylist()
    ):
        yield (
            file | {"content": batch["content"][row_index].as_buffer() or b""}
            if "content" in batch.column_names
            else file
        )


@contextmanager
def _spool_to_temp_file(slices: Iterator[dict]) -> Iterator[BinaryIO]:
    """Spool the next capture in ``slices`` to a temporary file so it can be read twice without being held in memory."""
    with tempfile.TemporaryFile(buffering=READ_BUFFER_BYTES) as stream:
        for row in slices:
            stream.write(row["content"])
            if not row["is_continued"]:
                break
        stream.seek(0)
        yield stream


def _open_captures(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, CaptureFile]]:
    filesystem_cache = {}
    rows = (row for batch in batches for row in _iter_file_rows(batch))
    for file in rows:
        if file.get("is_continued"):
            source = _spool_to_temp_file(chain([file], rows))
        elif "content" in file:
            source = io.BufferedReader(
                pa.BufferReader(file["content"]), READ_BUFFER_BYTES
            )
        else:
            if file["folder"] not in filesystem_cache:
                filesystem_cache[file["folder"]] = arrow_path(file["folder"])
            filesystem, path = filesystem_cache[file["folder"]]
            source = io.BufferedReader(
                filesystem.open_input_file(f"{path}/{file['file_name']}"),
                READ_BUFFER_BYTES,
            )
        with source as stream:
            yield file, CaptureFile(stream, file["size_bytes"])


def _map_captures(
    files: DataFrame,
    map_fn: Callable[[dict, CaptureFile], Iterable],
    schema: StructType,
) -> DataFrame:
    """Flat-map ``map_fn`` over each row of ``files`` and its opened capture, emitting size-bounded Arrow batches."""
    limit_arrow_batch_size(files.sparkSession)
    arrow_schema = to_arrow_schema(schema)
    frame_col_index = schema.names.index("frame") if "frame" in schema.names else None

    def get_frame_size(row: tuple) -> int:
        return 0 if frame_col_index is None else len(row[frame_col_index] or b"")

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for file, capture in _open_captures(batches)
            for row in map_fn(file, capture)
        )
        for batch in iter_bounded_batches(rows, ROWS_PER_BATCH, get_frame_size):
            yield pa.RecordBatch.from_arrays(list(zip(*batch)), schema=arrow_schema)

    captures = files.where(has_suffix("file_name", CAPTURE_SUFFIXES)).drop(
        "modified_at"
    )
    return (
        split_binary_content(captures) if "content" in captures.columns else captures
    ).mapInArrow(map_batches, schema)


def summarize_captures(files: DataFrame) -> DataFrame:
    """Return each capture's format, frame count, time range and state (``ok``, ``damaged``, ``foreign`` or ``empty``)."""

    def summarize_capture(file: dict, capture: CaptureFile) -> Iterator[tuple]:
        frame_stats = get_frame_stats(
            _iter_split_frames(file, capture) if "entry" in file else capture
        )
        yield file["file_name"], capture.size, capture.container, file.get(
            "state", capture.state
        ), *frame_stats

    workload = None if "content" in files.columns else Workload.of(files)
    if (
        workload is None
        or (is_oversized := _build_oversized_condition(workload)) is None
    ):
        return _map_captures(files, summarize_capture, CAPTURE_LISTING_SCHEMA)
    splits = compute_capture_splits(
        files.where(is_oversized), workload.fair_share(TASK_BYTES), workload.tasks
    )
    unsplit_files = files.join(splits, "file_name", "left_anti").repartition(
        workload.tasks
    )
    agg_exprs = F.sum("frame_count"), F.min("first_ns"), F.max("last_ns")
    split_summaries = _map_captures(
        splits.repartition(workload.tasks), summarize_capture, CAPTURE_LISTING_SCHEMA
    )
    return _map_captures(
        unsplit_files, summarize_capture, CAPTURE_LISTING_SCHEMA
    ).union(split_summaries.groupBy(*CAPTURE_LISTING_SCHEMA.names[:4]).agg(*agg_exprs))


def _build_oversized_condition(workload: Workload) -> Column | None:
    """Build a predicate for captures exceeding the per-core share of total bytes or 256 MiB. Return None if none do."""
    threshold_bytes = workload.fair_share(MOST_BYTES_PER_TASK)
    return (
        col("size_bytes") > threshold_bytes
        if workload.largest_bytes > threshold_bytes
        else None
    )


def _is_count_only(file: dict, state: str) -> bool:
    return file.get("is_wanted") is not None and not (
        file["is_wanted"] and state == "ok"
    )


def seconds_since(origin_ns: Column) -> Column:
    """Return a frame's time in seconds since ``origin_ns``, subtracting integer nanoseconds to avoid precision loss."""
    return try_subtract("epoch_ns", origin_ns) / NS_PER_SECOND


def _build_frames_df(
    files: DataFrame, map_fn: Callable[[dict, CaptureFile], Iterable]
) -> DataFrame:
    return _map_captures(files, map_fn, FRAME_SCHEMA).withColumns(
        {
            "captured_length": length("frame"),
            "total_length": col("total_length").try_cast("int"),
            "stated_length": col("total_length"),
            "timestamp_seconds": seconds_since(col("file_start_ns")),
        }
    )


def _read_frames_from_files(files: DataFrame, container: str | None) -> DataFrame:
    def iter_frame_rows(file: dict, capture: CaptureFile) -> Iterator[tuple]:
        if container not in (None, capture.container):
            return
        frame_buffer = deque(
            enumerate(capture, start=1),
            maxlen=MAX_BUFFERED_FRAMES if capture.size <= HELD_BYTES else 1,
        )
        if not frame_buffer or _is_count_only(file, capture.state):
            yield file["file_name"], capture.state, (
                frame_buffer[-1][0] if frame_buffer else 0
            ), *NULL_FRAME
            return
        is_fully_buffered = frame_buffer[0][0] == 1
        for packet_number, frame in (
            frame_buffer if is_fully_buffered else enumerate(capture, start=1)
        ):
            if packet_number == 1:
                file_fields = file["file_name"], capture.state, 1, frame[0]
            yield *file_fields, packet_number, *frame

    return _build_frames_df(files, iter_frame_rows)


def _iter_split_frames(split: dict, capture: CaptureFile) -> Iterator[Frame]:
    return islice(
        capture.frames_from(RecordPosition(**split["entry"]), split["interfaces"]),
        split["frame_count"],
    )


def _read_frames_from_splits(splits: DataFrame) -> DataFrame:
    def iter_frame_rows(split: dict, capture: CaptureFile) -> Iterator[tuple]:
        if _is_count_only(split, split["state"]):
            yield split["file_name"], split["state"], split["frame_count"], *NULL_FRAME
            return
        file_fields = split["file_name"], split["state"], 1, next(iter(capture))[0]
        for packet_number, frame in enumerate(
            _iter_split_frames(split, capture), start=split["frames_before"] + 1
        ):
            yield *file_fields, packet_number, *frame

    return _build_frames_df(splits, iter_frame_rows)


def compute_capture_splits(
    files: DataFrame, split_bytes: int, tasks: int, container: str | None = None
) -> DataFrame:
    """Divide the captures in a folder into input splits that tasks can read independently.

    Records have no sync marker, so each task finds a record boundary heuristically and scans to the end of its byte
    range. The first range starts at a known boundary, so all boundaries are valid if each scan starts where the
    previous one ended. Scans also collect section and interface declarations, and a prefix scan over these gives each
    split the ``interfaces`` in effect at its entry position. A file is omitted if boundary validation fails, if a
    frame references an interface that has not been declared earlier, or if it has no frames.
    """

    def scan_split(file: dict, capture: CaptureFile) -> Iterator[tuple]:
        if container in (None, capture.container):
            scan_result = capture.piece(file["start"], file["start"] + split_bytes)
            yield *map(
                file.get, SPLIT_KEY_SCHEMA.names
            ), *scan_result, capture.container, capture.state

    file_window = Window.partitionBy("file_name").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_contiguous = (col("start") == 0) | col("entry").eqNullSafe(
        lag("exit").over(file_window)
    )
    section_window = Window.partitionBy("file_name", "section").orderBy("start")
    file_columns = {
        "proven": bool_and("proven").over(full_file_window),
        "state": last("state").over(full_file_window),
        "frames_before": coalesce(F.sum("frame_count").over(preceding_window), lit(0)),
    }
    return checkpoint_df(
        _map_captures(
            files.withColumn("start", explode_split_offsets(split_bytes)).repartition(
                tasks
            ),
            scan_split,
            SPLIT_SCHEMA,
        )
        .withColumn(
            "past_end", count_if(col("exit").isNull()).over(preceding_window) > 0
        )
        .where("NOT past_end")
        .withColumn("section", count_if("opens_section").over(file_window))
        .withColumn("declared", flatten(collect_list("declared").over(section_window)))
        .withColumn("interfaces", coalesce(lag("declared").over(file_window), array()))
        .withColumn("proven", is_contiguous & (col("borrowed") <= size("interfaces")))
        .withColumns(file_columns)
        .where("proven AND frame_count > 0")
        .select(
            *SPLIT_KEY_SCHEMA.names,
            "state",
            "entry",
            "interfaces",
            "frame_count",
            "frames_before",
        )
    )


def _read_oversized_frames(
    files: DataFrame, container: str | None, workload: Workload
) -> DataFrame:
    """Read files in splits where possible. Otherwise, read each in one task and repartition its frames for decoding."""

    def read_and_repartition(whole_files: DataFrame) -> DataFrame:
        chunk_id = floor_div(col("packet_number"), FRAMES_PER_RUN)
        return _read_frames_from_files(whole_files, container).repartition(
            workload.tasks, "capture_file", chunk_id
        )

    if "content" in files.columns:
        return read_and_repartition(files)
    splits = compute_capture_splits(
        files, workload.fair_share(TASK_BYTES), workload.tasks, container
    )
    frames = _read_frames_from_splits(splits.repartition(workload.tasks))
    unsplit_files = files.join(splits, "file_name", "left_anti")
    return (
        frames
        if unsplit_files.isEmpty()
        else frames.unionByName(
            read_and_repartition(unsplit_files.repartition(workload.tasks))
        )
    )


def unpack_captures(
    files: DataFrame, container: str | None = None, workload: Workload | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the frames of regular captures and the repartitioned frames of oversized ones (None if there are none).

    Each row includes its file's ``state`` and ``timestamp_seconds`` relative to the file's first frame. Captures that
    have no frames or are count-only produce placeholder rows with a null ``packet_number`` so they can still be
    tracked. ``frame_count`` is the number of frames a row represents. Pass ``workload`` to skip measuring the files.
    """
    workload = workload or Workload.of(files)
    if (is_oversized := _build_oversized_condition(workload)) is None:
        return _read_frames_from_files(files, container), None
    oversized_frames = _read_oversized_frames(
        files.where(is_oversized), container, workload
    )
    return (
        _read_frames_from_files(files.where(~is_oversized), container),
        oversized_frames,
    )


def read_frames(
    files: DataFrame, container: str | None = None, spread: bool = True
) -> DataFrame:
    """Read all complete frames, optionally for one ``container`` format. Damaged files are read up to the corruption.

    With ``spread=False``, file sizes are not measured and each file is processed by one task. Use this for captures
    stored in a table when frames are not decoded: one task must parse each file anyway, and measuring it requires a read.
    """
    frames, oversized_frames = (
        unpack_captures(files, container)
        if spread
        else (_read_frames_from_files(files, container), None)
    )
    return (
        frames if oversized_frames is None else frames.unionByName(oversized_frames)
    ).where(col("packet_number").isNotNull())


def format_frame_dump(frames: DataFrame) -> DataFrame:
    """Return each frame's record header fields and hex-encoded bytes."""
    header_columns = [
        "capture_file",
        "packet_number",
        "epoch_ns",
        "link_layer",
        "captured_length",
        "total_length",
    ]
    return frames.select(*header_columns, lower(F.hex("frame")).alias("frame_hex"))


def frame_times(frames: DataFrame) -> DataFrame:
    """Return each frame's ``timestamp_seconds`` and ``global_seconds`` (relative to the earliest frame overall).

    The timestamps are materialized so that the captures are parsed only once.
    """
    timestamps = scratch_table(
        frames.select("capture_file", "packet_number", "timestamp_seconds", "epoch_ns")
    )
    return timestamps.withColumn(
        "global_seconds", seconds_since(timestamps.agg(F.min("epoch_ns")).scalar())
    ).drop("epoch_ns")
