"""List folders of raw files, filter the files by name, and read only the selected ones.

Spark's file sources skip empty files and certain file names, and read every file before a join can filter it out.
Instead, one task lists the folder into a table, and tasks read the selected files by name. Only names are shuffled.
"""

import io
import os
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    endswith,
    explode,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode_outer,
    sequence,
    split,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hopscope.plans.lineage import scratch_table
from hopscope.plans.shaping import force_shuffle_join
from hopscope.schemas import BYTES, LONG, build_schema
from hopscope.session import ARROW_BATCH_BYTES
from hopscope.sources.storage import arrow_path, qualify_path

FILE_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
NAMES_PER_BATCH = 10_000
SMALL_FILE_BYTES = 2**20
SPLIT_BYTES = 16 * 2**20
TASK_BYTES = 128 * 2**20

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_workload_aggs() -> list[Column]:
    metrics = {
        "files": count("*"),
        "total_bytes": F.sum("size_bytes"),
        "largest_bytes": F.max("size_bytes"),
    }
    return [coalesce(value, lit(0)).alias(name) for name, value in metrics.items()]


@dataclass(frozen=True)
class Workload:
    """File count and size statistics, used to distribute work across ``cores``."""

    cores: int
    files: int
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, files_df: DataFrame) -> "Workload":
        """Compute the workload from the ``size_bytes`` column of a file listing."""
        return cls(
            files_df.sparkSession.sparkContext.defaultParallelism,
            *files_df.agg(*_build_workload_aggs()).first(),
        )

    @property
    def tasks(self) -> int:
        """The number of tasks needed to use every core and keep each task's output size manageable."""
        return max(self.cores, self.total_bytes // TASK_BYTES)

    def fair_share(self, max_bytes: int) -> int:
        """Return the file size above which a task would become a straggler, capped at ``max_bytes``."""
        return min(max_bytes, max(SMALL_FILE_BYTES, self.total_bytes // self.cores))


@dataclass(frozen=True)
class FileSet:
    """A set of files in one folder. ``listing`` holds their ``file_name``, ``size_bytes`` and ``modified_at``."""

    folder: str
    listing: DataFrame
    workload: Workload

    @classmethod
    def chosen(cls, folder: str, listing_df: DataFrame) -> "FileSet":
        """Snapshot a listing of a qualified ``folder``, collecting workload metrics in the same pass."""
        observation = Observation()
        cores = listing_df.sparkSession.sparkContext.defaultParallelism
        listing_df = scratch_table(
            listing_df.select(*FILE_LISTING_SCHEMA.names).observe(
                observation, *_build_workload_aggs()
            )
        )
        return cls(folder, listing_df, Workload(cores, **observation.get))

    def only(self, names_df: DataFrame) -> "FileSet":
        """Return the files whose ``file_name`` is in ``names_df``."""
        return self.chosen(
            self.folder,
            self.listing.join(force_shuffle_join(names_df), "file_name", "left_semi"),
        )

    def without(self, names_df: DataFrame) -> "FileSet":
        """Return the files whose ``file_name`` is not in ``names_df``."""
        return self.chosen(
            self.folder,
            self.listing.join(force_shuffle_join(names_df), "file_name", "left_anti"),
        )

    def locations(self) -> DataFrame:
        """Return the listing with a ``folder`` column, repartitioned for tasks that stream the files themselves."""
        return self.listing.repartition(self.workload.tasks).withColumn(
            "folder", lit(self.folder)
        )

    def contents(self) -> DataFrame:
        """Return the listing with each file's bytes as ``content``. Each value is limited to 2 GiB."""
        return self._read(self.listing.withColumn("is_wanted", lit(True))).drop(
            "is_wanted", "lines"
        )

    def lines(self, max_split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Read UTF-8 files as ``file_name``, 1-based ``line_number`` and ``line``. An empty file yields a null line."""
        all_files_df = self.listing.withColumn("is_wanted", lit(True))
        return self.lines_of(all_files_df, max_split_bytes).select(
            "file_name", "line_number", "line"
        )

    def lines_of(
        self, files_df: DataFrame, max_split_bytes: int = SPLIT_BYTES
    ) -> DataFrame:
        """Like :meth:`lines` for the given listing rows, keeping extra columns and adding a ``lines_read`` count per row.

        If ``is_wanted`` is false, the file's lines are only counted and its rows have a null line.
        Only a line feed terminates a line. Spark's text source cannot number lines, so large files are split
        here: a first pass counts the lines in each split, after which the splits can be read independently.
        """
        split_bytes = self.workload.fair_share(max_split_bytes)
        files_df = files_df.drop("modified_at")
        is_small = col("size_bytes") <= split_bytes
        splits_df = files_df.where(is_small).selectExpr(
            "*", "0L AS start", "0L AS lines_before"
        )
        if self.workload.largest_bytes > split_bytes:
            preceding_window = (
                Window.partitionBy("file_name")
                .orderBy("start")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            ranges_df = files_df.where(~is_small).withColumn(
                "start", explode_split_offsets(split_bytes)
            )
            splits_df = splits_df.unionByName(
                self._read(ranges_df, split_bytes, only_count=True)
                .withColumn(
                    "lines_before",
                    coalesce(F.sum("lines").over(preceding_window), lit(0)),
                )
                .where("lines > 0")
                .drop("lines", "content")
            )
        lines_read = when(col("is_wanted"), isnotnull("line").cast("long")).otherwise(
            col("lines")
        )
        return (
            self._read(splits_df, split_bytes)
            .select(
                "*",
                posexplode_outer(_split_content_into_lines()).alias("index", "line"),
            )
            .withColumns(
                {
                    "line_number": expr("lines_before + coalesce(index, 0) + 1"),
                    "lines_read": lines_read,
                }
            )
            .select(*files_df.columns, "line_number", "line", "lines_read")
        )

    def _read(
        self, df: DataFrame, split_bytes: int | None = None, only_count: bool = False
    ) -> DataFrame:
        """Add the ``lines`` count and, if requested, the ``content`` of each file or of the lines starting in a split."""
        folder = self.folder

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = arrow_path(folder)
            for batch in batches:
                line_counts, contents, buffered_bytes = [], [], 0
                for rows_read, row in enumerate(batch.to_pylist(), start=1):
                    with filesystem.open_input_file(
                        f"{path}/{row['file_name']}"
                    ) as file:
                        content = (
                            _read_split_lines(file, row["start"], split_bytes)
                            if split_bytes
                            else file.read()
                        )
                    line_counts.append(_count_lines(content))
                    contents.append(
                        content if row["is_wanted"] and not only_count else b""
                    )
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= ARROW_BATCH_BYTES or rows_read == len(batch):
                        output_batch = batch[
                            rows_read - len(line_counts) : rows_read
                        ].append_column("lines", pa.array(line_counts))
                        yield output_batch.append_column("content", pa.array(contents))
                        line_counts, contents, buffered_bytes = [], [], 0

        schema = StructType([*df.schema, *build_schema(lines=LONG, content=BYTES)])
        return df.repartition(self.workload.tasks).mapInArrow(read_batches, schema)


def explode_split_offsets(split_bytes: int) -> Column:
    """Generate one row per split start offset for a file of ``size_bytes``."""
    return explode(
        sequence(lit(0).cast("long"), col("size_bytes") - 1, lit(split_bytes))
    )


def _count_lines(content: bytes) -> int:
    return content.count(b"\n") + (content[-1:] not in (b"", b"\n"))


def _split_content_into_lines() -> Column:
    size = F.length("content")
    trimmed = substring(
        "content", 1, size - endswith("content", lit(b"\n")).cast("int")
    )
    return when(
        size > 0, split(make_valid_utf8(trimmed.cast("string")), "\n")
    ).otherwise(array())


def _read_split_lines(source: pa.NativeFile, start: int, length: int) -> bytes:
    reader = io.BufferedReader(source)
    end = min(start + length, source.size())
    if start:
        reader.seek(start - 1)
        reader.readline()
    content = reader.read(max(end - reader.tell(), 0))
    return (
        content
        if not content or content.endswith(b"\n")
        else content + reader.readline()
    )


def _entries(folder: str, suffixes: tuple[str, ...]) -> Iterator[fs.FileInfo]:
    """Yield entries matching ``suffixes``. Local listings are paginated; Arrow can only list other file systems in full."""
    filesystem, path = arrow_path(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from (
            entry
            for entry in filesystem.get_file_info(fs.FileSelector(path))
            if entry.path.endswith(suffixes)
        )
        return
    with os.scandir(path) as entries:
        paths = (entry.path for entry in entries if entry.name.endswith(suffixes))
        while page := list(islice(paths, NAMES_PER_BATCH)):
            yield from filesystem.get_file_info(page)


def _to_record_batches(entries: Iterable[fs.FileInfo]) -> Iterator[pa.RecordBatch]:
    files = (entry for entry in entries if entry.is_file)
    while rows := [
        (file.base_name, file.size, file.mtime_ns // 1_000)
        for file in islice(files, NAMES_PER_BATCH)
    ]:
        yield pa.RecordBatch.from_arrays(list(zip(*rows)), schema=FILE_LISTING_SCHEMA)


def iter_listing_batches(
    folder: str, suffixes: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Iterate over the rows of :func:`folder_listing` in batches of bounded size."""
    return _to_record_batches(_entries(folder, tuple(suffixes)))


def stat_files(names_df: DataFrame, folder: str) -> DataFrame:
    """Return a :func:`folder_listing` row for each ``file_name`` that still exists, without listing the folder."""

    def stat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = arrow_path(folder)
        for batch in batches:
            yield from _to_record_batches(
                filesystem.get_file_info(
                    [f"{path}/{name}" for name in batch[0].to_pylist()]
                )
            )

    partitioned_df = names_df.select("file_name").repartition(
        names_df.sparkSession.sparkContext.defaultParallelism
    )
    return partitioned_df.mapInArrow(
        stat_batches, from_arrow_schema(FILE_LISTING_SCHEMA)
    )


def folder_listing(
    spark: SparkSession, folder: str, suffixes: Sequence[str]
) -> DataFrame:
    """Lazily list the files directly in a qualified ``folder`` that match ``suffixes``, using a single task."""

    def list_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_listing_batches(folder, suffixes)

    return spark.range(1, numPartitions=1).mapInArrow(
        list_folder, from_arrow_schema(FILE_LISTING_SCHEMA)
    )


def list_files(
    spark: SparkSession, folder: str, suffixes: Sequence[str] = ("",)
) -> FileSet:
    """List all files directly in ``folder`` whose names end in one of ``suffixes``, including empty files."""
    folder = qualify_path(spark, folder)
    return FileSet.chosen(folder, folder_listing(spark, folder, suffixes))
