"""Incrementally maintain the five dashboard reports so they match the store's current rows as loads arrive.

A load can replace a file, which can lower counts, shrink time ranges and split flowlets. Streaming aggregations do not
support retractions, so the reports are derived from small persisted per-file summaries instead. An update reads only
the new loads, the replaced rows and those summaries. A full refresh from the whole store is needed only when
compaction or expiry has dropped rows that the reports still count.
"""

from bisect import bisect_left
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when
from pyspark.sql.types import StructType

from hopscope.functions.arithmetic import divide_and_round
from hopscope.functions.packets import in_flow, is_outbound, volume_rollup_aggregates
from hopscope.operators.links import link_totals, throughput_report
from hopscope.operators.network import resolve_link_endpoints
from hopscope.operators.reports import DEFAULT_SOURCE_IP, run_reports
from hopscope.operators.traffic import compute_port_shares
from hopscope.plans.crowding import lookup_join
from hopscope.plans.lineage import scratch_table
from hopscope.plans.shaping import empty_table, run_concurrently
from hopscope.schemas import (
    DOUBLE,
    FLOW_KEY,
    LONG,
    PACKET_SCHEMA,
    TABLE_SCHEMAS,
    build_schema,
)
from hopscope.sources.storage import list_record_numbers, write_record
from hopscope.sources.store import LoadOptions, Store
from hopscope.streaming.flowlet_cells import FlowletCells
from hopscope.streaming.upserts import UpsertTable
from hopscope.streaming.watch import WatchJob, watch_folders

CAPTURE_POINT_KEY = ("capture_direction", "src_port_id", "dst_port_id")
FILE_CAPTURE_POINT_KEY = ("capture_file", *CAPTURE_POINT_KEY)
TOTALS_SCHEMA = build_schema(
    load=LONG,
    packet_count=LONG,
    total_bytes=LONG,
    payload_count=LONG,
    payload_bytes=LONG,
)
TIME_RANGE_SCHEMA = build_schema(first_ts=DOUBLE, last_ts=DOUBLE)


def _aggregate_file_totals(changes_df: DataFrame) -> DataFrame:
    """Aggregate new totals per changed file and capture point, flagging groups with no added rows as ``removed``."""

    def when_added(column_name: str, condition: Column | bool = True) -> Column:
        return when(col("is_added") & condition, col(column_name))

    added_timestamp = when_added("timestamp_seconds", col("total_length").isNotNull())
    return changes_df.groupBy(*FILE_CAPTURE_POINT_KEY).agg(
        F.max("load").alias("load"),
        count_if("is_added").alias("packet_count"),
        F.sum(when_added("total_length")).alias("total_bytes"),
        count(when_added("payload_length")).alias("payload_count"),
        F.sum(when_added("payload_length")).alias("payload_bytes"),
        F.min(added_timestamp).alias("first_ts"),
        F.max(added_timestamp).alias("last_ts"),
        (~bool_or("is_added")).alias("removed"),
    )


class Dashboard:
    """Maintains the five report tables under ``output``. Each update's batch id is the last load number it covers."""

    def __init__(
        self, store: Store, output: str, src_ip: str = DEFAULT_SOURCE_IP
    ) -> None:
        self._store = store
        self._src_ip = src_ip
        spark = store.spark
        self._reports = {
            name: UpsertTable(
                spark,
                f"{output}/{name}",
                df.schema,
                *[FLOW_KEY if name == "distinct_flows" else ()] * 2,
            )
            for name, df in run_reports(
                lambda name: empty_table(spark, TABLE_SCHEMAS[name])
            ).items()
        }
        summary_schema = StructType(
            [
                *(PACKET_SCHEMA[name] for name in FILE_CAPTURE_POINT_KEY),
                *TOTALS_SCHEMA,
                *TIME_RANGE_SCHEMA,
            ]
        )
        self._files = UpsertTable(
            spark,
            f"{output}/summaries/files",
            summary_schema,
            FILE_CAPTURE_POINT_KEY,
            ["capture_file"],
            buckets=1,
        )
        self._points = UpsertTable(
            spark, f"{output}/summaries/points", summary_schema, CAPTURE_POINT_KEY
        )
        self._cells = FlowletCells(spark, f"{output}/summaries/cells")
        self._updates = f"{output}/summaries/updates"

    def read(self) -> dict[str, DataFrame]:
        """Return all five reports by name, as of the last completed update."""
        return {
            name: table.read(self._last_update() + 1)
            for name, table in self._reports.items()
        }

    def refresh(self) -> None:
        """Catch up with the store's committed loads. An interrupted update is first replayed with the same loads."""
        snapshot = self._store.snapshot()
        while (last_completed := self._last_update()) < (
            batch_id := snapshot.state().last_load
        ):
            full_refresh = last_completed < snapshot.state().horizon
            if full_refresh:
                changes_df = snapshot.packets_of(snapshot.loads()).withColumn(
                    "is_added", lit(True)
                )
            else:
                batch_id = (
                    last_started
                    if (last_started := self._files.last_batch()) > last_completed
                    else batch_id
                )
                changes_df = self._changes(
                    snapshot,
                    [
                        load
                        for load in snapshot.loads()
                        if last_completed < load <= batch_id
                    ],
                )
            self._update(changes_df, batch_id, full_refresh)
            write_record(
                snapshot.spark, self._updates, batch_id, {"anew": full_refresh}
            )

    def _last_update(self) -> int:
        return max(list_record_numbers(self._store.spark, self._updates), default=-1)

    def _update(self, changes_df: DataFrame, batch_id: int, full_refresh: bool) -> None:
        totals_df = scratch_table(_aggregate_file_totals(changes_df))
        # This table is written first, so its last batch id identifies the most recently started update.
        (self._files.replace if full_refresh else self._files.upsert)(
            totals_df, batch_id
        )
        steps = (
            (self._update_network, totals_df),
            (self._update_flows, changes_df),
            (self._update_flowlets, changes_df),
        )
        run_concurrently(
            self._store.spark,
            *(partial(step, df, full_refresh, batch_id) for step, df in steps),
        )

    def _changes(self, snapshot: Store, loads: list[int]) -> DataFrame:
        """Return the packets added by ``loads`` (``is_added`` is true) and the packets they replaced."""
        changed_files_df = snapshot.stored_files(loads).select(
            col("file_name").alias("capture_file")
        )
        replaced_files_df = (
            self._files.read(loads[-1], like=changed_files_df)
            .select("capture_file", "load")
            .distinct()
        )
        file_counts_by_load = dict(
            replaced_files_df.groupBy("load").count().take(loads[-1])
        )
        added_df = snapshot.packets_of(loads).withColumn("is_added", lit(True))
        if not file_counts_by_load:
            return added_df
        # If a load has since been compacted, its rows are in the next load that still exists.
        source_loads = sorted(
            {
                snapshot.loads()[bisect_left(snapshot.loads(), load)]
                for load in file_counts_by_load
            }
        )
        previous_df = snapshot.packets_of(source_loads)
        file_names_df = replaced_files_df.drop("load")
        removed_df = lookup_join(
            previous_df,
            file_names_df,
            "capture_file",
            sum(file_counts_by_load.values()),
            "id",
            "left_semi",
        )
        return added_df.unionByName(removed_df.withColumn("is_added", lit(False)))

    def _update_network(
        self, totals_df: DataFrame, full_refresh: bool, batch_id: int
    ) -> None:
        """Update the capture point totals and the network reports derived from them.

        New files are added incrementally. A replaced file can shrink a time range, so it requires reaggregating all
        file summaries.
        """
        if full_refresh:
            summaries_df = totals_df
        elif self._files.read(batch_id, like=totals_df).isEmpty():
            summaries_df = totals_df.unionByName(
                self._points.read(batch_id), allowMissingColumns=True
            )
        else:
            summaries_df = self._files.read(batch_id + 1)
        sums = (F.sum(name).alias(name) for name in TOTALS_SCHEMA.names[1:])
        time_range = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias(
            "last_ts"
        )
        self._points.replace(
            summaries_df.groupBy(*CAPTURE_POINT_KEY).agg(*sums, *time_range), batch_id
        )
        reports = self._network_reports(self._points.read(batch_id + 1)).items()
        run_concurrently(
            self._store.spark,
            *(
                partial(self._reports[name].replace, df, batch_id)
                for name, df in reports
            ),
        )

    def _network_reports(self, capture_points_df: DataFrame) -> dict[str, DataFrame]:
        links_df, ports_df, switches_df = map(
            self._store.table, ("links", "ports", "switches")
        )
        outbound_df = capture_points_df.filter(is_outbound()).select(
            col("src_port_id").alias("port_id"), "packet_count"
        )
        link_totals_df = link_totals(
            capture_points_df.filter("total_bytes IS NOT NULL"), links_df
        )
        avg_payload = divide_and_round(
            F.sum("payload_bytes"), F.sum("payload_count"), 4
        ).alias("avg_payload_length")
        return {
            "packets_per_port": compute_port_shares(outbound_df, ports_df, switches_df),
            "link_throughput": throughput_report(
                link_totals_df, resolve_link_endpoints(links_df, ports_df, switches_df)
            ),
            "average_payload": capture_points_df.filter("payload_count > 0")
            .groupBy("capture_direction")
            .agg(avg_payload),
        }

    def _update_flows(
        self, changes_df: DataFrame, full_refresh: bool, batch_id: int
    ) -> None:
        table = self._reports["distinct_flows"]
        sign = when(col("is_added"), 1).otherwise(-1)
        deltas_df = (
            changes_df.filter(
                in_flow()
                & col("total_length").isNotNull()
                & (col("src_ip") == self._src_ip)
            )
            .groupBy(*FLOW_KEY)
            .agg(
                F.sum(sign).alias("packet_count"),
                F.sum(sign * col("total_length")).alias("total_bytes"),
            )
        )
        if full_refresh:
            return table.replace(deltas_df, batch_id)
        flows_df = (
            deltas_df.unionByName(table.read(batch_id, like=deltas_df))
            .groupBy(*FLOW_KEY)
            .agg(*volume_rollup_aggregates())
        )
        table.upsert(flows_df.withColumn("removed", col("packet_count") == 0), batch_id)

    def _update_flowlets(
        self, changes_df: DataFrame, full_refresh: bool, batch_id: int
    ) -> None:
        table = self._reports["flowlet_count"]
        if full_refresh:
            return table.replace(self._cells.start_from(changes_df, batch_id), batch_id)
        [count_column] = table.schema.names
        counts_df = table.read(batch_id).union(self._cells.apply(changes_df, batch_id))
        table.replace(counts_df.agg(F.sum(count_column).alias(count_column)), batch_id)


def watch_and_update_reports(
    store: Store,
    capture_dir: str | None,
    dump_dir: str | None,
    output: str,
    interval: str | None = None,
    options: LoadOptions | None = None,
    src_ip: str = DEFAULT_SOURCE_IP,
) -> WatchJob:
    """Load new or changed files, replacing stored files of the same name, and refresh the dashboard after each batch.

    The reports are initialized from all data already in the store, regardless of which job loaded it. Either folder
    may be None, but not both.
    """
    folders = {
        kind: folder
        for kind, folder in (("captures", capture_dir), ("dumps", dump_dir))
        if folder
    }
    if not folders:
        raise ValueError("there must be a folder of captures or of dumps to watch")
    dashboard = Dashboard(store, output, src_ip)
    dashboard.refresh()
    return watch_folders(
        store,
        folders,
        f"{output}/checkpoint",
        interval,
        options,
        replace=True,
        after_load=dashboard.refresh,
    )
