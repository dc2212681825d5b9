"""Expire packets after a retention period, keeping only daily aggregates that contain no addresses.

An expiry is a load that replaces its files with zero rows and adds their aggregates, so one commit moves the traffic
from the packet table to the history. Compacting the loads that held those files then drops their rows and rejects.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from hopscope.functions.packets import (
    capture_port_id,
    volume_rollup_aggregates,
    volume_aggregates,
)
from hopscope.ingest.compaction import compact_store
from hopscope.ingest.loading import stamp_attempts, get_expired_files
from hopscope.plans.lineage import scratch_table
from hopscope.plans.shaping import empty_table
from hopscope.schemas import PACKET_SCHEMA
from hopscope.sources.store import EXPIRED, HISTORY_KEY_SCHEMA, LOADED, Store


def _get_files_with_arrival_times(
    store: Store, arrivals: DataFrame | None
) -> DataFrame:
    """Return each unexpired ``capture_file`` with its ``load``, ``rows_loaded`` and ``arrived_at``."""
    logged_arrival = coalesce("arrived_at", "attempted_at")
    files = (
        store.holdings()
        .filter(col("status") == LOADED)
        .withColumn("arrived_at", logged_arrival)
    )
    if arrivals is not None:
        latest_arrivals = arrivals.groupBy("file_name").agg(
            F.max("arrived_at").alias("given")
        )
        files = files.join(latest_arrivals, "file_name", "left").withColumn(
            "arrived_at", coalesce("given", "arrived_at")
        )
    return files.select(
        col("file_name").alias("capture_file"), "load", "rows_loaded", "arrived_at"
    )


def _aggregate_daily_traffic(
    store: Store, files: DataFrame, loads: list[int] | None = None
) -> DataFrame:
    """Aggregate the current rows of ``files`` by arrival day. Packets are pre-aggregated per file before the join."""
    group_cols = capture_port_id().alias("port_id"), "capture_direction", "protocol"
    per_file = (
        store.packets_in(store.folders(loads))
        .groupBy("capture_file", "load", *group_cols)
        .agg(*volume_aggregates())
    )
    return (
        per_file.join(
            files.withColumn("arrival_day", col("arrived_at").cast("date")),
            ["capture_file", "load"],
        )
        .groupBy(*HISTORY_KEY_SCHEMA.names)
        .agg(count("*").alias("file_count"), *volume_rollup_aggregates())
    )


def _utc_timestamp_literal(timestamp: datetime) -> Column:
    # A datetime literal would be converted through the system and session time zones.
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")


def get_latest_arrival(
    store: Store, arrivals: DataFrame | None = None
) -> datetime | None:
    """Return the latest arrival time of any file with rows, for use as the current time when replaying an archive."""
    return (
        _get_files_with_arrival_times(store, arrivals)
        .filter("rows_loaded > 0")
        .agg(F.max("arrived_at"))
        .first()[0]
    )


def _roll_up_into_history(snapshot: Store, expiring_files: DataFrame) -> None:
    expiring_files = scratch_table(expiring_files)
    if loads := [
        row.load
        for row in expiring_files.select("load").distinct().take(len(snapshot.loads()))
    ]:
        log_entries = expiring_files.selectExpr(
            "capture_file AS file_name", f"'{EXPIRED}' AS status", "0 AS rows_loaded"
        )
        empty_load = snapshot.stage(empty_table(snapshot.spark, PACKET_SCHEMA))
        snapshot.commit(
            empty_load,
            stamp_attempts(log_entries, "expiry"),
            history=_aggregate_daily_traffic(snapshot, expiring_files, loads),
        )


def expire_packets(
    store: Store,
    retention: timedelta,
    as_of: datetime | None = None,
    arrivals: DataFrame | None = None,
) -> list[str]:
    """Move every file that arrived more than ``retention`` before ``as_of`` from the packet table to the history.

    A file's arrival time is the latest ``arrived_at`` for its ``file_name`` in ``arrivals``, falling back to its
    modification time in the source folder, then to its load time. Naive timestamps are treated as UTC. Other files
    keep their rows and ids, and expired files are never reloaded. The job is idempotent, and a rerun completes an
    interrupted run.

    Returns the superseded folders written by earlier runs. They still contain expired packets until they are deleted.
    """
    snapshot = store.snapshot()
    cutoff = _utc_timestamp_literal((as_of or datetime.now(UTC)) - retention)
    _roll_up_into_history(
        snapshot,
        _get_files_with_arrival_times(snapshot, arrivals).filter(
            col("arrived_at") < cutoff
        ),
    )

    snapshot = store.snapshot()
    files_to_purge = (
        snapshot.stored_files()
        .filter(col("status") == LOADED)
        .join(get_expired_files(snapshot), "file_name", "left_semi")
    )
    return compact_store(
        snapshot, up_to_load=files_to_purge.agg(F.max("load")).first()[0] or 0
    )


def get_traffic_by_tier(store: Store, arrivals: DataFrame | None = None) -> DataFrame:
    """Return all expired and current traffic by arrival day, with ``tier`` set to ``history`` or ``packets``."""
    snapshot = store.snapshot()
    current_traffic = _aggregate_daily_traffic(
        snapshot, _get_files_with_arrival_times(snapshot, arrivals)
    ).select(lit("packets").alias("tier"), "*")
    return current_traffic.unionByName(
        snapshot.history().withColumn("tier", lit("history"))
    )
