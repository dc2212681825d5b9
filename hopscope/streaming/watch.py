"""Watch folders and load each new file exactly once, across restarts.

Spark tasks list the folders and record new file names in manifest files (pages), which the stream reads. The driver
therefore tracks one file per batch, however many arrive. Each batch is read and stored like any other load. Files
must appear atomically (be renamed into the folder). The store's ingest log makes replayed batches idempotent. Each
file name is recorded only once, so modified files are detected by a separate periodic sweep.
"""

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future, wait
from contextlib import suppress
from functools import partial
from math import ceil
from threading import Lock, Thread
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from hopscope.ingest.loading import (
    SUFFIXES,
    check_options,
    store_delivery,
    without_unchanged,
)
from hopscope.plans.lineage import scratch_table
from hopscope.plans.shaping import force_shuffle_join, run_concurrently, union_all
from hopscope.schemas import TEXT, build_schema
from hopscope.sources.commits import ConcurrentWrite
from hopscope.sources.folders import (
    FILE_LISTING_SCHEMA,
    FileSet,
    folder_listing,
    stat_files,
)
from hopscope.sources.storage import (
    make_folder,
    list_file_names,
    qualify_path,
    remove,
    rename,
)
from hopscope.sources.store import LoadOptions, Store
from hopscope.streaming.running import NO_FILE_AGE_LIMIT_OPTIONS, start_stream
from hopscope.streaming.upserts import UpsertTable

JOB_NAME = "watch"
FILES_PER_BATCH = 100_000
SWEEP_INTERVAL_SECONDS = 60
MAX_CONFLICT_RETRIES = 10
# Poll for pages more often than they are written, to keep a file's latency close to one interval.
TRIGGERS_PER_INTERVAL = 10
PAGE_SCHEMA = build_schema(file_name=TEXT)


class FileArrivalLog:
    """A log of the distinct file names seen in fully qualified ``folders``, in size-limited pages under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        folders: Mapping[str, str],
        path: str,
        names_per_page: int,
    ) -> None:
        self._spark = spark
        self._folders = folders
        self._path = path
        self._names_per_page = names_per_page
        for kind in folders:
            make_folder(spark, f"{path}/{kind}")

    def look(self) -> None:
        """Scan the folders and record new file names. Names missed by an interrupted scan are recorded by the next."""
        run_concurrently(
            self._spark, *(partial(self._note_new, kind) for kind in self._folders)
        )

    def stream(self) -> DataFrame:
        """Stream the ``kind`` and ``file_name`` of recorded files, with at most one page of each kind per batch."""
        reader = self._spark.readStream.schema(PAGE_SCHEMA).options(
            maxFilesPerTrigger=1, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        return union_all(
            [
                reader.parquet(self._pages(kind)).withColumn("kind", lit(kind))
                for kind in self._folders
            ]
        )

    def _pages(self, kind: str) -> str:
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self._path}/{kind}")

    def _note_new(self, kind: str) -> None:
        spark = self._spark
        folder = self._folders[kind]
        staging_path = f"{self._path}/draft-{uuid.uuid4().hex}"
        known_files = force_shuffle_join(
            spark.read.schema(PAGE_SCHEMA).parquet(self._pages(kind))
        )
        new_files = FileSet.chosen(
            folder,
            folder_listing(spark, folder, SUFFIXES[kind]).join(
                known_files, "file_name", "anti"
            ),
        )
        if not new_files.workload.files:
            return
        pages = new_files.listing.select(*PAGE_SCHEMA.names).repartition(
            ceil(new_files.workload.files / self._names_per_page)
        )
        pages.write.option("maxRecordsPerFile", self._names_per_page).parquet(
            staging_path
        )
        for page in list_file_names(spark, staging_path, ".parquet"):
            rename(spark, f"{staging_path}/{page}", f"{self._path}/{kind}/{page}")
        remove(spark, staging_path)


class Loader:
    """Loads files found by batches and sweeps that are not in the store's ingest log, one load at a time.

    The log's distinct file names are cached in a table that is refreshed only after a sweep or another job has loaded
    data. The cache can omit the stream's own loads, because a running stream never delivers a file twice.
    """

    def __init__(
        self,
        store: Store,
        folders: Mapping[str, str],
        options: LoadOptions | None,
        after_load: Callable[[], None],
    ) -> None:
        self._store = store
        self._folders = folders
        self._options = options
        self._after_load = after_load
        self._turn = Lock()
        self._accounted_load = None
        self._tried = None

    def load_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Load the current contents of the files listed in a micro-batch."""
        folders = self._folders.items()
        with self._turn:
            load_ids = self._load(
                {
                    kind: stat_files(batch_df.where(col("kind") == kind), folder)
                    for kind, folder in folders
                }
            )
            if load_ids == [self._accounted_load + 1]:
                self._accounted_load += 1
            self._after_load()

    def sweep(self) -> None:
        """Process changes that never appear in a micro-batch."""
        with self._turn:
            self._load_changed()
            self._after_load()

    def _load_changed(self) -> None:
        """Do nothing: previously attempted files are not reloaded, even if they change."""

    def _load(self, listings: Mapping[str, DataFrame]) -> list[int]:
        """Load the listed files, retrying with a fresh snapshot if a concurrent job has stored some of them."""
        for _ in range(MAX_CONFLICT_RETRIES):
            with suppress(ConcurrentWrite):
                return self._attempt(self._store.snapshot(), listings)
        return self._attempt(self._store.snapshot(), listings)

    def _attempt(self, snapshot: Store, listings: Mapping[str, DataFrame]) -> list[int]:
        if snapshot.state().last_load != self._accounted_load:
            self._tried = scratch_table(
                snapshot.ingest_log().select("file_name").distinct()
            )
            self._accounted_load = snapshot.state().last_load
        selection_tasks = (
            partial(FileSet.chosen, self._folders[kind], self._unknown(listing))
            for kind, listing in listings.items()
        )
        file_sets = dict(
            zip(listings, run_concurrently(snapshot.spark, *selection_tasks))
        )
        return (
            self._store_news(snapshot, file_sets)
            if any(files.workload.files for files in file_sets.values())
            else []
        )

    def _unknown(self, listing: DataFrame) -> DataFrame:
        return listing.join(force_shuffle_join(self._tried), "file_name", "left_anti")

    def _store_news(
        self, snapshot: Store, file_sets: Mapping[str, FileSet]
    ) -> list[int]:
        return store_delivery(snapshot, file_sets, self._options, JOB_NAME)


class ReplacingLoader(Loader):
    """A loader that also reloads files whose rows have changed since the last load attempt by any job.

    Changes are detected by row checksum, so replaying a batch or touching a file has no effect. To avoid reading all
    files on every sweep, the loader records each file's size and modification time as of its last check.
    """

    def __init__(self, *settings: object, memory: str) -> None:
        super().__init__(*settings)
        self._examined = UpsertTable(
            self._store.spark,
            memory,
            from_arrow_schema(FILE_LISTING_SCHEMA),
            ["file_name"],
        )

    def _load_changed(self) -> None:
        spark = self._store.spark
        examined_files = force_shuffle_join(self._examined.read())
        listings = {
            kind: folder_listing(spark, folder, SUFFIXES[kind])
            for kind, folder in self._folders.items()
        }
        self._load(
            {
                kind: listing.join(examined_files, "file_name", "left_semi")
                for kind, listing in listings.items()
            }
        )

    def _unknown(self, listing: DataFrame) -> DataFrame:
        # Compare at millisecond precision: older checkpoints store milliseconds, while listings have microseconds.
        mtime_column = {"stamp": unix_millis("modified_at")}
        examined_files = force_shuffle_join(
            self._examined.read().withColumns(mtime_column)
        )
        return listing.withColumns(mtime_column).join(
            examined_files, ["file_name", "size_bytes", "stamp"], "left_anti"
        )

    def _store_news(
        self, snapshot: Store, file_sets: Mapping[str, FileSet]
    ) -> list[int]:
        known_files = self._tried.union(self._examined.read().select("file_name"))
        comparison_tasks = (
            partial(without_unchanged, snapshot, kind, files, known_files)
            for kind, files in file_sets.items()
        )
        load_ids = super()._store_news(
            snapshot,
            dict(zip(file_sets, run_concurrently(snapshot.spark, *comparison_tasks))),
        )
        examined_files = union_all([files.listing for files in file_sets.values()])
        self._examined.upsert(examined_files, (self._examined.last_batch() or 0) + 1)
        return load_ids


class WatchJob:
    """A running ``query`` with periodic tasks (intervals in seconds) and an ``on_stop`` hook. Awaited like a query."""

    def __init__(
        self,
        query: StreamingQuery,
        task_intervals: Mapping[Callable, float],
        on_stop: Callable[[], None],
    ) -> None:
        self.query, self._outcome = query, Future()
        Thread(
            target=self._attend_until_stopped,
            args=(task_intervals, on_stop),
            daemon=True,
        ).start()

    def _attend_until_stopped(
        self, task_intervals: Mapping[Callable, float], on_stop: Callable[[], None]
    ) -> None:
        next_run_at = {
            task: monotonic() + seconds for task, seconds in task_intervals.items()
        }
        try:
            while not self.query.awaitTermination(
                max(min(next_run_at.values()) - monotonic(), 0.01)
            ):
                task = min(next_run_at, key=next_run_at.get)
                task()
                next_run_at[task] = monotonic() + task_intervals[task]
            on_stop()
        except Exception as error:
            self._outcome.set_exception(error)
            self.query.stop()
        else:
            self._outcome.set_result(True)

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for the stream and its final sweep, re-raising any error from either. Return False on ``timeout``."""
        return bool(wait([self._outcome], timeout).done) and self._outcome.result()

    def stop(self) -> None:
        """Stop the stream and wait for the final sweep."""
        self.query.stop()
        self.awaitTermination()


def _parse_interval_ms(spark: SparkSession, interval: str) -> int:
    return spark.sql(
        "SELECT unix_millis(timestamp_millis(0) + CAST(? AS INTERVAL))", [interval]
    ).first()[0]


def watch_folders(
    store: Store,
    folders: Mapping[str, str],
    checkpoint: str,
    interval: str | None = None,
    options: LoadOptions | None = None,
    replace: bool = False,
    after_load: Callable[[], None] = lambda: None,
    files_per_batch: int = FILES_PER_BATCH,
    sweep_seconds: float = SWEEP_INTERVAL_SECONDS,
) -> WatchJob:
    """Load new files from the ``dumps`` and ``captures`` folders every ``interval``, or just once if it is unset.

    An invalid file is logged with the failure reason and does not stop the stream. Files already in the ingest log
    are skipped, unless ``replace`` is set: then a file overwrites any differing rows that any job stored under its
    name, and the next sweep reloads it whenever it changes. ``after_load`` is called after every batch and sweep.
    """
    check_options(store, options)
    folders = {
        kind: qualify_path(store.spark, folders[kind]) for kind in sorted(folders)
    }
    arrival_log = FileArrivalLog(
        store.spark, folders, f"{checkpoint}/arrivals", files_per_batch
    )
    loader_factory = (
        partial(ReplacingLoader, memory=f"{checkpoint}/examined") if replace else Loader
    )
    loader = loader_factory(store, folders, options, after_load)
    task_intervals = {loader.sweep: sweep_seconds}
    trigger = None
    if interval:
        interval_ms = _parse_interval_ms(store.spark, interval)
        task_intervals[arrival_log.look], trigger = (
            interval_ms / 1_000,
            f"{interval_ms // TRIGGERS_PER_INTERVAL} milliseconds",
        )
    arrival_log.look()
    query = start_stream(
        arrival_log.stream(), loader.load_batch, f"{checkpoint}/stream", trigger
    )
    return WatchJob(query, task_intervals, loader.sweep)
