"""File system operations that Spark's readers and writers do not provide.

Driver code uses the Hadoop FileSystem API, so it resolves paths as Spark does. Python tasks have no JVM access and
use Arrow file systems with fully qualified paths.
"""

import json
import os
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import compute, fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    spark_partition_id,
)

from hopscope.plans.streamed import split_binary_content
from hopscope.session import limit_arrow_batch_size

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
COPY_BUFFER_BYTES = 2**22

# Serialize this module's code with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    # Dotted attribute access triggers a failed JVM class lookup per package segment, costing a few milliseconds in total.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing ``path`` to a URI with the scheme and authority of its underlying file system."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"no such file or folder: {path}")
    return filesystem.resolvePath(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_file_names(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """List the names in ``folder`` that end in ``suffix``. Intended for folders with few files."""
    filesystem, hadoop_path = get_hadoop_path(spark, folder)
    return [
        name
        for status in filesystem.listStatus(hadoop_path)
        if (name := status.getPath().getName()).endswith(suffix)
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    filesystem, hadoop_path = get_hadoop_path(spark, source)
    if exists(spark, target) or not filesystem.rename(
        hadoop_path, get_hadoop_path(spark, target)[1]
    ):
        raise (FileExistsError if exists(spark, target) else OSError)(
            f"could not rename {source} to {target}"
        )


def replace_folder(
    spark: SparkSession,
    target: str,
    history_folder: str,
    write_fn: Callable[[str], None],
) -> None:
    """Call ``write_fn`` on a staging folder, then replace ``target`` with it once the write completes.

    A failed run leaves the last good folder in place. The replaced folder is archived under ``history_folder``.
    """
    export_folder = (
        f"{history_folder}/export={next_number(spark, history_folder, 'export')}"
    )
    write_fn(f"{export_folder}/draft")
    target_existed = exists(spark, target)
    if target_existed:
        rename(spark, target, f"{export_folder}/superseded")
    try:
        rename(spark, f"{export_folder}/draft", target)
    finally:
        if target_existed and not exists(spark, target):
            rename(spark, f"{export_folder}/superseded", target)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths that the caller wrote during this run."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)


def write_record(spark: SparkSession, folder: str, number: int, record: dict) -> None:
    """Atomically write a small record to ``<folder>/<number>.json``.

    If several writers use the same number, all but the first get a :class:`FileExistsError`. That check is atomic on
    mounted folders and wherever a rename fails on an existing target, as on HDFS. S3 has no such rename.
    """
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    name = f"{number}.json"
    filesystem, hadoop_path = get_hadoop_path(spark, temp_path)
    try:
        with closing(filesystem.create(hadoop_path)) as sink:
            sink.write(json.dumps(record).encode())
        if (uri := qualify_path(spark, temp_path)).startswith("file:"):
            # Use a hard link, because a local rename would overwrite a concurrent writer's record.
            path = arrow_path(uri)[1]
            os.link(path, os.path.join(os.path.dirname(path), name))
        else:
            rename(spark, temp_path, f"{folder}/{name}")
    finally:
        filesystem.delete(hadoop_path, False)


def read_record(spark: SparkSession, folder: str, number: int) -> dict:
    """Read a JSON record written by :func:`write_record`."""
    filesystem, hadoop_path = get_hadoop_path(spark, f"{folder}/{number}.json")
    with closing(filesystem.open(hadoop_path)) as source:
        return json.loads(source.readAllBytes())


def list_record_numbers(spark: SparkSession, folder: str) -> list[int]:
    """List a folder's record numbers in ascending order, using Arrow to avoid a JVM call per file."""
    if not exists(spark, folder):
        return []
    filesystem, path = arrow_path(qualify_path(spark, folder))
    names = (
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(path))
    )
    return sorted(
        int(name.removesuffix(".json"))
        for name in names
        if re.fullmatch(r"[0-9]+\.json", name)
    )


def get_writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` for :func:`list_completed_folders`, regardless of cluster settings."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def _list_numbered_paths(
    spark: SparkSession, parent: str, label: str, suffix: str = ""
) -> dict[int, str]:
    filesystem, pattern = get_hadoop_path(spark, f"{parent}/{label}=[0-9]*{suffix}")
    paths = sorted(
        status.getPath().toString() for status in filesystem.globStatus(pattern) or []
    )
    return {
        int(re.findall(rf"/{label}=(\d+)", path)[-1]): path.removesuffix(suffix)
        for path in paths
    }


def list_completed_folders(
    spark: SparkSession, parent: str, label: str
) -> dict[int, str]:
    """Return the ``<parent>/<label>=<number>...`` folders that have a ``_SUCCESS`` marker, one per number."""
    return _list_numbered_paths(spark, parent, label, "/_SUCCESS")


def next_number(spark: SparkSession, parent: str, label: str) -> int:
    """Return the highest folder number for ``label`` plus one, counting incomplete folders left by failed jobs."""
    return 1 + max(_list_numbered_paths(spark, parent, label), default=0)


def arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it for a URI from :func:`qualify_path`."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def write_file_atomically(
    filesystem: fs.FileSystem, folder: str, name: str, pieces: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and rename it on completion, unless the target exists by then."""
    if "/" in name:
        raise ValueError(f"not a file name: {name!r}")
    target = f"{folder}/{name}"
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**16
        ) as sink:
            sink.writelines(pieces)
        if filesystem.get_file_info(target).type == fs.FileType.NotFound:
            filesystem.move(temp_path, target)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


def _concat_content_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Concatenate a sorted batch's content into one chunk per file, to avoid per-line processing in Python."""
    names = compute.run_end_encode(batch["file_name"])
    contents = batch["content"]
    chunks_by_file = pa.ListArray.from_arrays(
        [0, *names.run_ends.to_pylist()], contents
    )
    return zip(
        names.values.to_pylist(),
        compute.binary_join(chunks_by_file, pa.scalar(b"", contents.type)).to_pylist(),
    )


def _contents(uris: Iterable[str]) -> Iterator[bytes]:
    for filesystem, path in map(arrow_path, uris):
        with filesystem.open_input_file(path) as source:
            yield from iter(partial(source.read, COPY_BUFFER_BYTES), b"")


def _write_sorted_chunks(pieces: DataFrame, folder: str, scratch: str | None) -> None:
    """Write sorted chunks whose ``file_name`` is ``/<name>``, or ``<part>/<name>`` for a multipart file."""
    spark = pieces.sparkSession
    limit_arrow_batch_size(spark)
    for path in filter(None, (folder, scratch)):
        make_folder(spark, path)
    uri = qualify_path(spark, folder)
    scratch_uri = scratch and qualify_path(spark, scratch)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        destination = arrow_path(uri)
        rows = (row for batch in batches for row in _concat_content_by_file(batch))
        for target, file_rows in groupby(rows, key=itemgetter(0)):
            part, _, name = target.partition("/")
            filesystem, path = (
                arrow_path(f"{scratch_uri}/{part}") if part else destination
            )
            if part:
                filesystem.create_dir(path)
                yield pa.record_batch({"file_name": [name], "part": [int(part)]})
            write_file_atomically(filesystem, path, name, map(itemgetter(1), file_rows))

    def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, parts in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            write_file_atomically(
                *arrow_path(uri),
                name,
                _contents(f"{scratch_uri}/{part}/{name}" for part in sorted(parts)),
            )
        yield from ()

    write_df = split_binary_content(pieces.select("file_name", "content")).mapInArrow(
        write_partition, "file_name string, part long"
    )
    if scratch:
        # Repartition explicitly: the part metadata rows are tiny, so Spark would coalesce them into one task.
        parts_by_file = write_df.repartition(
            spark.sparkContext.defaultParallelism, "file_name"
        ).groupBy("file_name")
        write_df = parts_by_file.agg(collect_list("part")).mapInArrow(
            concat_parts, "file_name string"
        )
    write_df.write.save(format="noop", mode="append")


def write_named_files(
    pieces: DataFrame, folder: str, scratch: str | None = None
) -> None:
    """Write one file per ``file_name`` to ``folder``, concatenating its binary ``content`` in ``position`` order.

    Writes are atomic and skip existing files, so tasks are safe to retry. Chunks are streamed, never collected in
    memory. Given a ``scratch`` folder, the chunks of a large file may have a ``part`` number that increases with
    their position. The parts are then sorted and written there in parallel, and only the final concatenation runs
    in a single task.
    """
    part = coalesce(col("part").cast("string"), lit("")) if scratch else lit("")
    partitioned_df = pieces.withColumn(
        "file_name", concat(part, lit("/"), "file_name")
    ).repartition("file_name")
    _write_sorted_chunks(
        partitioned_df.sortWithinPartitions("file_name", "position"), folder, scratch
    )


def write_files_in_ranges(
    pieces: DataFrame, folder: str, scratch: str, tasks: int
) -> None:
    """Like :func:`write_named_files`, but range-partition all chunks into balanced parts regardless of skew.

    The input is read twice, because Spark first samples it to determine the partition boundaries.
    """
    sort_cols = "file_name", "position"
    sorted_df = pieces.repartitionByRange(tasks, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    _write_sorted_chunks(
        sorted_df.withColumn(
            "file_name", concat_ws("/", spark_partition_id(), sort_cols[0])
        ),
        folder,
        scratch,
    )
