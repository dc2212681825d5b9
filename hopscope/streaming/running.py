"""Start streaming queries that either run indefinitely or process the available data and stop."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hopscope.schemas import PACKET_SCHEMA
from hopscope.session import session_settings
from hopscope.sources.storage import make_folder
from hopscope.sources.store import Store

BatchSink = Callable[[DataFrame, int], None]

# By default a file source ignores files that are a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class StoreStream:
    """A stream of packets from a store's committed loads, excluding rejected rows and incomplete loads.

    The streaming source is the commit log. Each batch of commits becomes a regular Parquet scan of their loads, pruned
    to the columns and directions that a report needs. Rows cannot be retracted, so a reloaded file is delivered
    again; :class:`~hopscope.streaming.dashboard.Dashboard` replaces its rows instead.
    """

    store: Store

    @property
    def sparkSession(self) -> SparkSession:
        """The Spark session, named to match ``DataFrame.sparkSession``."""
        return self.store.spark

    def commits(self) -> DataFrame:
        """Return a streaming DataFrame with the ``number`` of each commit."""
        spark = self.store.spark
        folder = self.store.commit_folder
        make_folder(spark, folder)
        return (
            spark.readStream.schema("number long")
            .options(**NO_FILE_AGE_LIMIT_OPTIONS)
            .json(folder)
        )

    def packets(self, commits: DataFrame, batch_id: int) -> DataFrame:
        """Return the packets for a batch of :meth:`commits`: a full snapshot for the first, then only new loads.

        Compaction commits add no rows. A stream lagging behind one needs the superseded folders until it catches up.
        """
        commit_numbers = [row.number for row in commits.take(self.store.state().number)]
        if batch_id == 0:
            return self.store.snapshot(max(commit_numbers)).table("packets")
        records = (self.store.snapshot(number).state() for number in commit_numbers)
        folders = [record.loads[record.added] for record in records if record.added]
        return self.store.packets_in(folders).select(*PACKET_SCHEMA.names)


PacketStream = DataFrame | StoreStream


def read_packet_stream(
    spark: SparkSession, folder: str, max_bytes_per_batch: int | None = None
) -> PacketStream:
    """Stream Parquet packet files from ``folder`` recursively, or return a :class:`StoreStream` if it is a store."""
    store = Store(spark, folder.rstrip("/").removesuffix("/rows"))
    if store.state().number:
        return StoreStream(store)
    reader = spark.readStream.schema(PACKET_SCHEMA).options(
        recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def start_stream(
    df: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Write to ``sink`` every ``interval`` (e.g. ``"1 minute"``), or if unset, process the available data and stop.

    A query copies the session configuration when it starts, so ``settings`` apply only to this query.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    with session_settings(df.sparkSession, settings or {}):
        return writer.trigger(**trigger).start()
