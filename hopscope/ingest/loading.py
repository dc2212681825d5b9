"""Load captures and dumps into a store. Every job can be rerun, even after an interruption, without duplicating rows.

All jobs take ``options``. The first load persists them for the store; later loads may pass the same ones or omit them.
Jobs may run concurrently. If another load of the same files, or the store's first load, commits first, the job commits
nothing and raises :class:`~hopscope.sources.commits.ConcurrentWrite`.
"""

from collections.abc import Mapping
from dataclasses import replace as replaced

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, convert_timezone, count, lit, localtimestamp

from hopscope.functions.names import CAPTURE_SUFFIXES, DUMP_SUFFIX
from hopscope.ingest import screening
from hopscope.ingest.conversion import dump_file_name, get_converted_captures
from hopscope.ingest.network import merge_topology
from hopscope.operators.topology import get_latest_document
from hopscope.plans.crowding import lookup_join
from hopscope.plans.lineage import checkpoint_and_count
from hopscope.plans.shaping import empty_table, force_shuffle_join, union_all
from hopscope.schemas import PACKET_SCHEMA, TABLE_SCHEMAS
from hopscope.sources.folders import FileSet, list_files
from hopscope.sources.store import EXPIRED, LOADED, LoadOptions, Store
from hopscope.sources.topology import read_documents, get_valid_documents

SUFFIXES = {"dumps": (DUMP_SUFFIX,), "captures": CAPTURE_SUFFIXES}


class InvalidTopology(ValueError):
    """Raised before any write when no valid topology document is found."""


class ConflictingOptions(ValueError):
    """Raised before any write when the requested load options differ from the store's."""


def check_options(store: Store, options: LoadOptions | None) -> None:
    """Raise :class:`ConflictingOptions` if ``options`` differ from the stored options."""
    stored_options = store.options()
    if options and stored_options and options != stored_options:
        raise ConflictingOptions(
            f"this store is loaded with {stored_options}, not {options}"
        )


def _resolve_load_options(
    store: Store, options: LoadOptions | None, captures: FileSet | None = None
) -> LoadOptions:
    """Resolve the load options. A new global clock starts at this load's earliest packet, or at the Unix epoch."""
    check_options(store, options)
    options = store.options() or options or LoadOptions()
    if not options.global_clock or options.origin_ns is not None:
        return options
    network_tables = store.table("ports"), store.table("switches")
    return replaced(
        options,
        origin_ns=captures
        and screening.get_earliest_packet_ns(captures.locations(), *network_tables)
        or 0,
    )


def _list_input_files(store: Store, **folders: str) -> dict[str, FileSet]:
    return {
        kind: list_files(store.spark, folder, SUFFIXES[kind])
        for kind, folder in folders.items()
    }


def _validate_files(
    store: Store, kind: str, files: FileSet, options: LoadOptions
) -> DataFrame:
    network_tables = store.table("ports"), store.table("switches")
    if kind == "dumps":
        return screening.validate_dump_files(files, *network_tables, options.full_flags)
    return screening.validate_captures(
        files.locations(), *network_tables, options, files.workload
    )


def get_expired_files(store: Store) -> DataFrame:
    """Return the ``file_name`` of each file expired by retention. These files must never be reloaded."""
    return store.stored_files().filter(col("status") == EXPIRED).select("file_name")


def stamp_attempts(attempts: DataFrame, job_name: str) -> DataFrame:
    """Add the audit columns ``attempted_at`` (UTC) and ``loaded_by`` to ingest log entries."""
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    return attempts.withColumns({"attempted_at": now, "loaded_by": lit(job_name)})


def _get_arrival_times(files_by_kind: Mapping[str, FileSet]) -> DataFrame:
    """Return each file's modification time, computed from the Unix epoch to be independent of the session time zone."""
    arrived_at = "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros(modified_at) AS arrived_at"
    return union_all([files.listing for files in files_by_kind.values()]).selectExpr(
        "file_name", arrived_at
    )


def _commit_validated_rows(
    store: Store,
    validated: DataFrame,
    options: LoadOptions,
    job_name: str,
    arrivals: DataFrame | None = None,
) -> int:
    load = store.stage(validated.withColumnRenamed("file_name", "capture_file"))
    staged_rows = load.rows.withColumnRenamed("capture_file", "file_name")
    attempts = stamp_attempts(screening.get_file_statuses(staged_rows), job_name)
    attempts = (
        attempts
        if arrivals is None
        else attempts.join(force_shuffle_join(arrivals), "file_name", "left")
    )
    return store.commit(
        load,
        attempts,
        screening.get_rejects(staged_rows.filter(~col("is_packet"))),
        options,
    )


def store_delivery(
    store: Store,
    files_by_kind: Mapping[str, FileSet],
    options: LoadOptions | None,
    job_name: str,
) -> list[int]:
    """Commit ``dumps`` and ``captures`` as one load logged under ``job_name``, replacing each file's existing rows.

    Returns a list containing the load number. With no files, the list is empty and nothing is written, except that a
    store's first load always creates the packet table and persists the options. Expired files are skipped.
    """
    store = store.snapshot()
    if store.state().history:
        files_by_kind = {
            kind: files.without(get_expired_files(store))
            for kind, files in files_by_kind.items()
        }
    options = _resolve_load_options(store, options, files_by_kind.get("captures"))
    validated_dfs = [
        _validate_files(store, kind, files, options)
        for kind, files in files_by_kind.items()
        if files.workload.files
    ]
    if validated_dfs:
        return [
            _commit_validated_rows(
                store,
                union_all(validated_dfs),
                options,
                job_name,
                _get_arrival_times(files_by_kind),
            )
        ]
    if not store.options():
        load = store.stage(empty_table(store.spark, PACKET_SCHEMA))
        store.commit(
            load, empty_table(store.spark, TABLE_SCHEMAS["ingest_log"]), options=options
        )
    return []


def _find_unchanged_files(store: Store, validated: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each file whose status, line count and checksum match its last attempt."""
    join_keys = ["file_name", "status", "lines_read", "checksum"]
    last_attempts = force_shuffle_join(store.statuses())
    return (
        screening.get_file_statuses(validated)
        .join(last_attempts, join_keys, "left_semi")
        .select("file_name")
    )


def without_unchanged(
    store: Store, kind: str, files: FileSet, tried_names: DataFrame
) -> FileSet:
    """Exclude files in ``tried_names`` that are unchanged since their last attempt, preserving their row ids."""
    options = store.options()
    if (
        not options
        or not files.workload.files
        or not (attempted_files := files.only(tried_names)).workload.files
    ):
        return files
    return files.without(
        _find_unchanged_files(
            store, _validate_files(store, kind, attempted_files, options)
        )
    )


def _load_new_files(
    store: Store,
    files_by_kind: Mapping[str, FileSet],
    replace: bool,
    options: LoadOptions | None,
) -> None:
    store = store.snapshot()

    def select_files_to_load(kind: str, files: FileSet) -> FileSet:
        candidates = files if replace else files.without(store.stored_files())
        return without_unchanged(store, kind, candidates, store.ingest_log())

    if store.loads():
        files_by_kind = {
            kind: select_files_to_load(kind, files)
            for kind, files in files_by_kind.items()
        }
    store_delivery(store, files_by_kind, options, "load")


def load_dumps(
    store: Store,
    dump_dir: str,
    replace: bool = False,
    options: LoadOptions | None = None,
) -> None:
    """Load a folder's text dumps. Files that are already stored are not read unless ``replace`` is set."""
    _load_new_files(store, _list_input_files(store, dumps=dump_dir), replace, options)


def load_captures(
    store: Store,
    capture_dir: str,
    replace: bool = False,
    options: LoadOptions | None = None,
) -> None:
    """Decode a folder's binary captures directly into the store. See :func:`load_dumps` for ``replace``."""
    _load_new_files(
        store, _list_input_files(store, captures=capture_dir), replace, options
    )


def load_folders(
    store: Store, capture_dir: str, dump_dir: str, options: LoadOptions | None = None
) -> None:
    """Load new captures and dumps together, as independent inputs even when a dump is named after a capture."""
    _load_new_files(
        store,
        _list_input_files(store, dumps=dump_dir, captures=capture_dir),
        False,
        options,
    )


def load_dump_lines(
    store: Store, lines: DataFrame, ports: DataFrame, switches: DataFrame
) -> None:
    """Load dumps from a table of ``file_name``, ``line_number`` and ``line``. A changed dump replaces its rows."""
    store = store.snapshot()
    lines = lines.filter(col("file_name").endswith(DUMP_SUFFIX))
    options = _resolve_load_options(store, None)
    if store.state().history:
        expired_files, file_count = checkpoint_and_count(get_expired_files(store))
        lines = lookup_join(
            lines,
            expired_files,
            "file_name",
            file_count,
            spread_by="line_number",
            how="left_anti",
        )
    attempted_files, file_count = checkpoint_and_count(
        store.statuses().filter("checksum IS NOT NULL").select("file_name")
    )
    if file_count:
        resubmitted_lines = lookup_join(
            lines,
            attempted_files,
            "file_name",
            file_count,
            spread_by="line_number",
            how="left_semi",
        )
        validated = screening.validate_dump_lines(
            resubmitted_lines, ports, switches, options.full_flags
        )
        unchanged_files, file_count = checkpoint_and_count(
            _find_unchanged_files(store, validated)
        )
        lines = lookup_join(
            lines,
            unchanged_files,
            "file_name",
            file_count,
            spread_by="line_number",
            how="left_anti",
        )
    if not (file_count and lines.isEmpty()):
        _commit_validated_rows(
            store,
            screening.validate_dump_lines(lines, ports, switches, options.full_flags),
            options,
            "load",
        )


def load_network(
    store: Store,
    topology_path: str,
    capture_dir: str,
    dump_dir: str,
    options: LoadOptions | None = None,
) -> None:
    """Load the network topology, then all dumps and all captures that have no dump.

    ``topology_path`` is a document, or a folder whose latest valid document is used. It is validated before any write.
    To avoid loading the same traffic twice, a dump is skipped if its capture is already stored.
    """
    check_options(store, options)
    document, document_count = checkpoint_and_count(
        get_latest_document(
            get_valid_documents(read_documents(store.spark, topology_path))
        )
    )
    if not document_count:
        raise InvalidTopology(f"no valid topology document at {topology_path}")
    dumps, captures = _list_input_files(
        store, dumps=dump_dir, captures=capture_dir
    ).values()
    captures = captures.without(get_converted_captures(dumps.listing))
    merge_topology(store, document)
    if store.loads():
        dumps = dumps.without(
            store.stored_files().select(dump_file_name("file_name").alias("file_name"))
        )
    _load_new_files(store, {"dumps": dumps, "captures": captures}, False, options)


def reprocess_failed(
    store: Store, capture_dir: str, dump_dir: str, options: LoadOptions | None = None
) -> DataFrame:
    """Retry the files whose last logged attempt did not succeed. No other files are read.

    Returns each retried file with its ``previous_status``, its new ``status`` and its ``rows_loaded``.
    """
    snapshot = store.snapshot()
    retry_candidates = snapshot.statuses().filter(~col("status").eqNullSafe(LOADED))
    retry_candidates = retry_candidates.select(
        "file_name", col("status").alias("previous_status")
    )
    files_by_kind = _list_input_files(store, dumps=dump_dir, captures=capture_dir)
    loads = store_delivery(
        snapshot,
        {kind: files.only(retry_candidates) for kind, files in files_by_kind.items()},
        options,
        "retry",
    )

    retried = store.ingest_log(loads).select("file_name", "status")
    row_counts = (
        store.packets_of(loads)
        .groupBy("capture_file")
        .count()
        .toDF("file_name", "rows_loaded")
    )
    return (
        retry_candidates.join(retried, "file_name")
        .join(row_counts, "file_name", "left")
        .fillna(0)
    )


def import_packets(store: Store, packets: DataFrame) -> None:
    """Import complete files from an existing packet table, preserving their rows and ids.

    A table can be imported in several batches. Raises ``ValueError`` if any id in a batch already exists in the store.
    """
    store = store.snapshot()
    if (
        store.loads()
        and not packets.join(
            store.packets().select("id").distinct(), "id", "left_semi"
        ).isEmpty()
    ):
        raise ValueError(
            "some of these packets have ids that the store has given out already"
        )
    files = packets.groupBy(col("capture_file").alias("file_name")).agg(
        count("*").alias("rows_loaded")
    )
    store.commit(
        store.stage(packets),
        stamp_attempts(files.withColumn("status", lit(LOADED)), "import"),
    )


def import_log(store: Store, ingest_log: DataFrame) -> None:
    """Import a previous loader's ingest log so that :func:`reprocess_failed` can retry its failures."""
    load = store.stage(empty_table(store.spark, PACKET_SCHEMA))
    store.commit(
        load, ingest_log.select("file_name", "attempted_at", "status", "detail")
    )
