"""Compact an incrementally loaded store into a few evenly sized files, each covering one direction and time range.

Every load spans the full time range, so a time-filtered query has to scan all of them. After compaction, Parquet file
and row group statistics enable data skipping, and replaced rows are permanently removed.
"""

from math import ceil

from pyspark.sql.functions import col

from hopscope.plans.crowding import estimate_num_partitions
from hopscope.sources.storage import get_size_bytes
from hopscope.sources.store import Store, get_packet_partition

TARGET_FILE_BYTES = 256 * 2**20
ROW_GROUP_BYTES = 16 * 2**20


def compact_store(
    store: Store,
    max_files: int | None = None,
    up_to_load: int | None = None,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> list[str]:
    """Compact all loads, or those up to and including ``up_to_load``, into at most ``max_files`` files.

    Each file is sorted by a single task, so the default is one file per million rows or per 256 MiB, whichever gives
    more files. Rows and IDs are unchanged. The ingest log retains each file's latest attempt and the attempt that
    stored its rows. The commit is atomic, so an interrupted run has no effect and loads can run concurrently. Returns
    the remaining superseded folders, as :meth:`~hopscope.sources.store.Store.remove_superseded` does.
    """
    if max_files is not None and max_files < 2:
        raise ValueError("each of the two directions needs a file")
    snapshot = store.snapshot()
    loads = [
        load for load in snapshot.loads() if up_to_load is None or load <= up_to_load
    ]
    if not loads:
        return store.remove_superseded()
    folder_sizes = (
        get_size_bytes(store.spark, f"{store.root}/rows/{folder}")
        for folder in snapshot.folders(loads)
    )
    stored_df = snapshot.packets_in(snapshot.folders(loads))
    # The range partition that spans both directions produces two files.
    num_partitions = (
        max_files - 1
        if max_files
        else max(
            ceil(sum(folder_sizes) / TARGET_FILE_BYTES),
            estimate_num_partitions(stored_df.count()),
        )
    )
    should_compact = col("load") <= loads[-1]
    sort_cols = ("kind", "timestamp_seconds", "id")
    packets_df = (
        snapshot.packets_of(snapshot.loads())
        .filter(should_compact)
        .withColumn("kind", get_packet_partition())
    )
    tables = {
        "rows": packets_df.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols),
        "ingest_log": snapshot.statuses()
        .union(snapshot.holdings())
        .filter(should_compact)
        .distinct(),
        "rejects": snapshot.rejects(loads[-1]),
    }
    snapshot.merge_loads(
        loads[-1],
        tables,
        **{"parquet.block.size": row_group_bytes, "maxRecordsPerFile": 0},
    )
    return store.remove_superseded()
