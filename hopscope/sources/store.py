"""Parquet store for the five tables, the ingest log and rejected input, all under one root directory.

::

    commits/<n>.json  switches/write=<id>/  ports/write=<id>/  links/write=<id>/  end_hosts/write=<id>/
    rows/load=<n>/write=<id>/kind=inbound|outbound|unused/
    rejects/load=<n>/write=<id>/  ingest_log/load=<n>/write=<id>/  history/load=<n>/write=<id>/

Loads are atomic: each writes to its own folders, which only become visible once a
:mod:`commit <hopscope.sources.commits>` references them. Reloading a file hides its previous rows from readers and
does not affect other files. When two loads run concurrently, the one that finishes second is rebased onto the first,
unless they include the same files.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    when,
)
from pyspark.sql.types import DateType, StructType

from hopscope.functions.names import DUMP_SUFFIX
from hopscope.functions.packets import is_outbound
from hopscope.plans.crowding import lookup_join
from hopscope.plans.lineage import checkpoint_and_count
from hopscope.plans.shaping import conform_to_schema, empty_table, run_concurrently
from hopscope.schemas import (
    LONG,
    NETWORK_TABLE_SCHEMAS,
    PACKET_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    build_schema,
)
from hopscope.session import session_settings
from hopscope.sources.commits import (
    Commit,
    ConcurrentWrite,
    add_commit,
    read_commit,
    reserve_ids,
)
from hopscope.sources.storage import exists, make_folder, remove, rename

LOADED, EXPIRED = "loaded", "expired"
# Partition value for lines and frames that did not produce a packet.
UNUSED = "unused"
INBOUND, OUTBOUND = "inbound", "outbound"
LOAD_ATTEMPT_SCHEMA = build_schema(
    lines_read=LONG,
    rows_loaded=LONG,
    checksum=LONG,
    loaded_by=TEXT,
    arrived_at=TIME,
    first_load=LONG,
)
LOAD_TABLE_SCHEMAS = {
    "rows": StructType(
        [
            *PACKET_SCHEMA,
            *build_schema(
                line_number=LONG,
                lines_read=LONG,
                file_reason=TEXT,
                line=TEXT,
                reason=TEXT,
                kind=TEXT,
            ),
        ]
    ),
    "rejects": build_schema(file_name=TEXT, line_number=LONG, line=TEXT, reason=TEXT),
    "ingest_log": StructType([*TABLE_SCHEMAS["ingest_log"], *LOAD_ATTEMPT_SCHEMA]),
}
HISTORY_KEY_SCHEMA = build_schema(
    arrival_day=DateType(), port_id=LONG, capture_direction=TEXT, protocol=TEXT
)
HISTORY_SCHEMA = StructType(
    [
        *HISTORY_KEY_SCHEMA,
        *build_schema(file_count=LONG, packet_count=LONG, total_bytes=LONG),
    ]
)
STORE_SCHEMAS = {
    **NETWORK_TABLE_SCHEMAS,
    **LOAD_TABLE_SCHEMAS,
    "history": HISTORY_SCHEMA,
}
# Allow one open writer per kind; otherwise each task sorts all its rows by kind before writing.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class LoadOptions:
    """Options for parsing files into rows. They are set by a store's first load and apply to all later loads.

    ``full_flags`` keeps a dump line's whole TCP flag group instead of one token. ``applications`` labels a captured
    frame with its highest-layer protocol, such as HTTP, as dumps do. ``global_clock`` makes all capture timestamps
    relative to a shared ``origin_ns`` instead of each file's first frame.
    """

    full_flags: bool = False
    global_clock: bool = False
    applications: bool = False
    origin_ns: int | None = field(default=None, compare=False)


@dataclass(frozen=True)
class StagedLoad:
    """A load whose ``rows`` are written but not visible to readers until it is committed on top of ``base``."""

    base: Commit
    folder: str
    rows: DataFrame
    brings_ids: bool


def get_packet_partition() -> Column:
    """Return a packet's partition value. Partitioning by direction lets a query for one direction prune the other."""
    return when(is_outbound(), OUTBOUND).otherwise(INBOUND)


def _get_latest_log_entries(log_df: DataFrame) -> DataFrame:
    """Return the latest entry per file. Ties prefer a successful load, then the first status alphabetically."""
    status = col("status")
    latest_first_window = Window.partitionBy("file_name").orderBy(
        desc("first_load"),
        desc("attempted_at"),
        status.eqNullSafe(LOADED).desc(),
        status.asc_nulls_last(),
    )
    return (
        log_df.withColumn("age", row_number().over(latest_first_window))
        .filter("age = 1")
        .drop("age")
    )


def _get_logged_recordings(log_df: DataFrame) -> DataFrame:
    """Map logged files to recording names. A capture and its dump share a name, as a job may want only one loaded."""
    return log_df.select(
        regexp_replace("file_name", rf"{re.escape(DUMP_SUFFIX)}\z", "").alias(
            "recording"
        )
    )


@dataclass(frozen=True)
class Store:
    """The store under ``root``, as of its latest commit or a ``pinned`` one. Tables not yet written read as empty."""

    spark: SparkSession
    root: str
    pinned: Commit | None = None
    _own_folders: set[str] = field(default_factory=set, repr=False, compare=False)

    def table(self, name: str) -> DataFrame:
        """Read the ``packets``, ``switches``, ``ports``, ``links`` or ``end_hosts`` table."""
        if name == "packets":
            return self.packets().drop("line_number")
        return self._read(name, self.state().network.get(name, ())).drop("load")

    def has_table(self, name: str) -> bool:
        """Return whether a network table has been written."""
        return name in self.state().network

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a network table, creating it if needed. Columns missing from ``df`` are set to null.

        Raises ``ConcurrentWrite`` if another job appends to the table first, since their ids may collide.
        """
        base, folder = self.state(), self._new_folder()
        self._write(name, folder, df)

        def apply_append(latest: Commit) -> Commit:
            if latest.network.get(name) != base.network.get(name):
                raise ConcurrentWrite(
                    f"another job has meanwhile added {name} to {self.root}"
                )
            return replace(
                latest,
                network={**latest.network, name: [*base.network.get(name, ()), folder]},
            )

        self._publish(base, folder, apply_append)

    @property
    def commit_folder(self) -> str:
        """Path of the commit log, which holds one record per committed change."""
        return f"{self.root}/commits"

    def state(self) -> Commit:
        """Return the commit used for reads: the pinned one if set, otherwise the latest."""
        return self.pinned or read_commit(self.spark, self.commit_folder)

    def snapshot(self, number: int | None = None) -> "Store":
        """Return a store pinned to the current commit or to commit ``number``. Use it in jobs that read, then write."""
        return replace(
            self,
            pinned=(
                read_commit(self.spark, self.commit_folder, number)
                if number
                else self.state()
            ),
        )

    def loads(self) -> list[int]:
        """Return the committed load numbers. Loads compacted together are listed under their highest number."""
        return sorted(self.state().loads)

    def options(self) -> LoadOptions | None:
        """Return the options shared by all loads, or None before the first load from files."""
        options = self.state().options
        return options and LoadOptions(**options)

    def packets(self) -> DataFrame:
        """Return the current packets of every file, including ``line_number`` for those parsed from a dump."""
        snapshot = self.snapshot()
        return snapshot.packets_of(snapshot.loads()).drop("load")

    def packets_of(self, loads: Sequence[int]) -> DataFrame:
        """Return each file's latest packets within ``loads``, with their ``load`` number. No other load is read."""
        packets_df = self.packets_in(self.folders(loads))
        if len(loads) > 1:
            versions_by_file = self.stored_files(loads).groupBy(
                col("file_name").alias("capture_file")
            )
            latest_versions_df = versions_by_file.agg(
                F.max("load").alias("current"), count("*").alias("count")
            )
            replaced_df, replaced_count = checkpoint_and_count(
                latest_versions_df.filter("count > 1")
            )
            if replaced_count:
                joined_df = lookup_join(
                    packets_df,
                    replaced_df,
                    "capture_file",
                    replaced_count,
                    spread_by="id",
                    how="left",
                )
                return joined_df.filter(
                    col("load") == coalesce("current", "load")
                ).select(*packets_df.columns)
        return packets_df

    def packets_in(self, folders: Sequence[str]) -> DataFrame:
        """Scan all packets in the given folders, including those that have since been replaced."""
        return (
            self._read("rows", folders)
            .filter(col("kind") != UNUSED)
            .select(*PACKET_SCHEMA.names, "line_number", "load")
        )

    def folders(self, loads: Sequence[int] | None = None) -> list[str]:
        """Return the folders of the given loads (all by default), relative to a table's base path."""
        folders_by_load = self.state().loads
        return [
            folders_by_load[load]
            for load in (sorted(folders_by_load) if loads is None else loads)
        ]

    def stored_files(self, loads: Sequence[int] | None = None) -> DataFrame:
        """Return the log entries that stored a version of a file, including empty versions such as after expiry."""
        # Entries imported from another loader's log have no row count and no data in this store.
        return self.ingest_log(loads).filter(
            col("status").isin(LOADED, EXPIRED) & col("rows_loaded").isNotNull()
        )

    def holdings(self) -> DataFrame:
        """Return the log entry for the currently stored version of each file."""
        return _get_latest_log_entries(self.stored_files())

    def ingest_log(self, loads: Sequence[int] | None = None) -> DataFrame:
        """Return all file load attempts, optionally limited to ``loads``. Compaction preserves ``first_load``."""
        return self._read("ingest_log", self.folders(loads)).withColumn(
            "first_load", coalesce("first_load", "load")
        )

    def statuses(self) -> DataFrame:
        """Return the latest load attempt for each file."""
        return _get_latest_log_entries(self.ingest_log())

    def rejects(self, up_to_load: int | None = None) -> DataFrame:
        """Return the files and lines rejected in each file's latest load attempt."""
        snapshot = self.snapshot()
        rejects_df = snapshot._read("rejects", snapshot.folders()).filter(
            col("load") <= (up_to_load or snapshot.state().last_load)
        )
        return rejects_df.join(
            snapshot.statuses(), ["file_name", "load"], "left_semi"
        ).drop("load")

    def history(self) -> DataFrame:
        """Return daily traffic totals for expired files."""
        sums = (
            F.sum(name).alias(name)
            for name in HISTORY_SCHEMA.names
            if name not in HISTORY_KEY_SCHEMA.names
        )
        return (
            self._read("history", self.state().history)
            .groupBy(*HISTORY_KEY_SCHEMA.names)
            .agg(*sums)
        )

    def stage(self, df: DataFrame) -> StagedLoad:
        """Stage a load by writing its packets, along with any rows where ``is_packet`` is false.

        Both are written in one pass, so the input is decoded once and the rejects and log derive from the stored data.
        Without an ``id`` column, rows are assigned ids above all stored ids. These are not consecutive, because each
        task generates ids in its own range.
        """
        base, has_ids = self.state(), "id" in df.columns
        if not has_ids:
            df = df.withColumn(
                "id", monotonically_increasing_id() + base.highest_id + 1
            )
        is_packet = col("is_packet") if "is_packet" in df.columns else lit(True)
        folder = self._new_folder(base.last_load + 1)
        self._write(
            "rows",
            folder,
            df.withColumn(
                "kind", when(~is_packet, UNUSED).otherwise(get_packet_partition())
            ),
        )
        staged_df = self._read("rows", [folder]).withColumn(
            "is_packet", col("kind") != UNUSED
        )
        return StagedLoad(base, folder, staged_df, has_ids)

    def commit(
        self,
        load: StagedLoad,
        attempts_df: DataFrame,
        rejects_df: DataFrame | None = None,
        options: LoadOptions | None = None,
        history: DataFrame | None = None,
    ) -> int:
        """Commit a load and return its number. Staged rows replace each file marked as loaded in ``attempts_df``.

        The load is rebased onto any loads committed since it began, without rereading its input. If one of them
        attempted the same recording or set the store's options, or if imported ids may collide, the staged data is
        deleted and :class:`~hopscope.sources.commits.ConcurrentWrite` is raised.
        """
        rejects_df = (
            empty_table(self.spark, LOAD_TABLE_SCHEMAS["rejects"])
            if rejects_df is None
            else rejects_df
        )
        tables = {"rejects": rejects_df, "ingest_log": attempts_df} | (
            {} if history is None else {"history": history}
        )
        writes = (
            partial(self._write, name, load.folder, df) for name, df in tables.items()
        )
        (max_staged_id,), *_ = run_concurrently(
            self.spark, load.rows.agg(F.max("id")).first, *writes
        )
        pending_load = _PendingLoad(self, load, ["rows", *tables], max_staged_id)

        def apply_load(latest: Commit) -> Commit:
            pending_load.line_up_behind(latest)
            return replace(
                latest,
                loads={**latest.loads, pending_load.number: pending_load.folder},
                added=pending_load.number,
                highest_id=max(max_staged_id or 0, latest.highest_id),
                options=asdict(options) if options else latest.options,
                history=(
                    latest.history
                    if history is None
                    else [*latest.history, pending_load.folder]
                ),
            )

        add_commit(self.spark, self.commit_folder, load.base, apply_load)
        return pending_load.number

    def merge_loads(
        self,
        up_to_load: int,
        tables: Mapping[str, DataFrame],
        **parquet_options: object,
    ) -> None:
        """Compact all loads through ``up_to_load`` into one. ``tables`` holds their live rows as of this snapshot.

        Loads committed concurrently stay on top of the result. Only another merge of the same loads is a conflict.
        """
        base = self.state()
        folder = self._new_folder(up_to_load)
        merged_loads = {
            load: name for load, name in base.loads.items() if load <= up_to_load
        }
        writes = (
            partial(self._write, name, folder, df, **parquet_options)
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)

        def apply_merge(latest: Commit) -> Commit:
            if not merged_loads.items() <= latest.loads.items():
                raise ConcurrentWrite(
                    f"another job has meanwhile compacted {self.root}"
                )
            return replace(
                latest,
                loads={
                    load: name
                    for load, name in latest.loads.items()
                    if load > up_to_load
                }
                | {up_to_load: folder},
                horizon=base.last_load,
                superseded=[
                    *filter(self._paths_of, latest.superseded),
                    *merged_loads.values(),
                ],
            )

        self._publish(base, folder, apply_merge)

    def remove_superseded(self) -> list[str]:
        """Delete the superseded folders written by this instance and return the paths of those that remain.

        Data from earlier runs is never deleted here. Its owner can delete it once no reader uses an older snapshot.
        """
        superseded = read_commit(self.spark, self.commit_folder).superseded
        for folder in superseded:
            self._discard(folder, LOAD_TABLE_SCHEMAS)
        return [path for folder in superseded for path in self._paths_of(folder)]

    def _new_folder(self, load: int | None = None) -> str:
        folder = (f"load={load}/" if load else "") + f"write={uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def _paths_of(self, folder: str) -> list[str]:
        return [
            path
            for name in LOAD_TABLE_SCHEMAS
            if exists(self.spark, path := f"{self.root}/{name}/{folder}")
        ]

    def _discard(self, folder: str, tables: Mapping[str, StructType]) -> None:
        for name in tables if folder in self._own_folders else ():
            remove(self.spark, f"{self.root}/{name}/{folder}")

    def _publish(
        self, base: Commit, folder: str, apply_change: Callable[[Commit], Commit]
    ) -> None:
        try:
            add_commit(self.spark, self.commit_folder, base, apply_change)
        except ConcurrentWrite:
            self._discard(folder, STORE_SCHEMAS)
            raise

    def _write(self, name: str, folder: str, df: DataFrame, **options: object) -> None:
        writer = conform_to_schema(df, STORE_SCHEMAS[name]).write.options(**options)
        with session_settings(
            df.sparkSession, CONCURRENT_WRITER_CONF if name == "rows" else {}
        ):
            (writer.partitionBy("kind") if name == "rows" else writer).parquet(
                f"{self.root}/{name}/{folder}"
            )

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*STORE_SCHEMAS[name], *build_schema(load=LONG, write=TEXT)]
        )
        base_path = f"{self.root}/{name}"
        if not folders:
            return empty_table(self.spark, schema).drop("write")
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).drop(
            "write"
        )


class _PendingLoad:
    """A fully written, uncommitted load whose ``number`` and ``folder`` are rebased to follow the latest load.

    If another writer has used its ids, it commits a reservation for a new range and rewrites its rows, at most once.
    Later rebases only need a conflict check on the new loads and a few renames, so a busy watcher cannot starve a
    long-running load.
    """

    def __init__(
        self,
        store: Store,
        load: StagedLoad,
        tables: Sequence[str],
        highest_id: int | None,
    ) -> None:
        self.number = load.base.last_load + 1
        self.folder = load.folder
        self._store = store
        self._load = load
        self._tables = tables
        self._highest_id = highest_id
        self._reserved: range | None = None

    def line_up_behind(self, latest: Commit) -> None:
        """Rebase the load onto ``latest``. On conflict, delete its data and raise ``ConcurrentWrite``."""
        store = self._store
        base = self._load.base
        newer_loads = [load for load in latest.loads if load >= self.number]
        has_rows = self._highest_id is not None
        highest_id_changed = latest.highest_id != base.highest_id
        if latest.options != base.options:
            self._give_up("fixed the options of")
        if has_rows and self._load.brings_ids and (newer_loads or highest_id_changed):
            self._give_up("given out ids in")
        if newer_loads and self._clashes_with(
            replace(store, pinned=latest), newer_loads
        ):
            self._give_up("stored some of the same files or ids in")
        if has_rows and highest_id_changed and not self._reserved:
            self._reserved = reserve_ids(
                store.spark, store.commit_folder, self._highest_id - base.highest_id
            )
            self._move(
                latest.last_load + 1, id_shift=self._reserved[-1] - self._highest_id
            )
        elif newer_loads:
            self._move(latest.last_load + 1)

    def _clashes_with(self, snapshot: Store, loads: Sequence[int]) -> bool:
        # Skip older entries in a compacted load: this load already saw them when it selected its files.
        concurrent_df = _get_logged_recordings(
            snapshot.ingest_log(loads).filter(col("first_load") >= self.number)
        )
        conflicts_df = concurrent_df.join(
            _get_logged_recordings(snapshot._read("ingest_log", [self.folder])),
            "recording",
            "left_semi",
        )
        if self._reserved:
            is_reserved = col("id").between(self._reserved[0], self._reserved[-1])
            conflicts_df = conflicts_df.union(
                snapshot.packets_in(snapshot.folders(loads))
                .filter(is_reserved)
                .select("capture_file")
            )
        return not conflicts_df.isEmpty()

    def _move(self, load_number: int, id_shift: int = 0) -> None:
        store = self._store
        folder = self._store._new_folder(load_number)
        for name in self._tables:
            if name == "rows" and id_shift:
                store._write(
                    name,
                    folder,
                    store._read(name, [self.folder]).withColumn(
                        "id", col("id") + id_shift
                    ),
                )
            else:
                make_folder(store.spark, f"{store.root}/{name}/load={load_number}")
                rename(
                    store.spark,
                    f"{store.root}/{name}/{self.folder}",
                    f"{store.root}/{name}/{folder}",
                )
        store._discard(self.folder, LOAD_TABLE_SCHEMAS)
        self.number, self.folder = load_number, folder

    def _give_up(self, reason: str) -> None:
        self._store._discard(self.folder, STORE_SCHEMAS)
        raise ConcurrentWrite(f"another job has meanwhile {reason} {self._store.root}")
