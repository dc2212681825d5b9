"""A keyed Parquet table that supports streaming upserts."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from hopscope.plans.shaping import conform_to_schema, empty_table
from hopscope.schemas import BOOLEAN, INT, LONG, build_schema
from hopscope.sources.storage import (
    get_writer_with_success_marker,
    list_completed_folders,
)

NUM_BUCKETS = 16
# The tier of a folder that holds a full snapshot of the table.
SNAPSHOT_TIER = 99


class Layer(NamedTuple):
    """The folder written by one batch. It supersedes all earlier folders of a lower ``tier``."""

    batch_id: int
    tier: int
    folder: str


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each micro-batch writes its changes to a new folder, and reads take each key's latest row.

    Readers use one completed folder per batch, so partial writes are invisible and replays are idempotent. When a
    tier exceeds ``max_changes`` folders, they are compacted into one folder of the next tier (tiered compaction):
    over n batches a row is rewritten about log n times, and the superseded folders can be expired.

    Rows are hash-partitioned into ``buckets`` by the key columns ``bucket_by``, so a batch reads only the buckets it
    affects. The bucket count is fixed for the life of the table. A table without ``keys`` is append-only.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    buckets: int = NUM_BUCKETS
    max_changes: int = 7

    def last_batch(self) -> int | None:
        """Return the ID of the last fully written batch, or None if there is none."""
        return max((layer.batch_id for layer in self._layers()), default=None)

    def read(
        self,
        before: int | None = None,
        like: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, or the rows as of the last batch with an ID below ``before``.

        If ``like`` is given, semi-join with it on ``bucket_by`` and prune all other buckets. ``where`` is pushed down
        to the scan, so if it matches one version of a row, it must also match all later versions.
        """
        layers = self._layers(before)
        if not layers:
            return empty_table(self.spark, self.schema)
        rows = self._stored(layers).filter(lit(True) if where is None else where)
        if like is not None:
            bucket_ids = [
                bucket
                for bucket, in like.select(self._bucket()).distinct().take(self.buckets)
            ]
            lookup_keys = like.select(*self.bucket_by).distinct()
            rows = rows.filter(col("bucket").isin(bucket_ids)).join(
                lookup_keys, list(self.bucket_by), "left_semi"
            )
        return (
            (self._newest(rows) if layers[1:] else rows)
            .filter("removed IS NOT TRUE")
            .select(*self.schema.names)
        )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``rows``."""
        self._write(self._stamped(rows, batch_id), batch_id, SNAPSHOT_TIER)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or update ``rows``, one per key. A row with ``removed`` set is a tombstone that deletes its key."""
        layers, layers_to_compact, tier = self._layers(batch_id), [], 0
        while (
            len(tier_layers := [layer for layer in layers if layer.tier == tier])
            >= self.max_changes
        ):
            layers_to_compact, tier = layers_to_compact + tier_layers, tier + 1
        rows = self._stamped(rows, batch_id)
        if layers_to_compact:
            rows = self._newest(rows.unionByName(self._stored(layers_to_compact)))
        self._write(
            (
                rows
                if len(layers_to_compact) < len(layers)
                else rows.filter("removed IS NOT TRUE")
            ),
            batch_id,
            tier,
        )

    def _write(self, rows: DataFrame, batch_id: int, tier: int) -> None:
        writer = get_writer_with_success_marker(rows)
        if self.bucket_by:
            sorted_rows = rows.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", *(self.keys or self.bucket_by)
            )
            writer = get_writer_with_success_marker(sorted_rows).partitionBy("bucket")
        writer.parquet(f"{self.path}/batch={batch_id}.{tier}.{uuid.uuid4().hex}")

    def _layers(self, before: int | None = None) -> list[Layer]:
        layers = []
        for batch_id, folder in sorted(
            list_completed_folders(self.spark, self.path, "batch").items()
        ):
            if before is None or batch_id < before:
                tier = int(folder.rsplit(".", 2)[1])
                layers = [
                    layer for layer in layers if SNAPSHOT_TIER > tier <= layer.tier
                ] + [Layer(batch_id, tier, folder)]
        return layers

    def _stored_schema(self) -> StructType:
        return StructType(
            [*self.schema, *build_schema(batch_id=LONG, removed=BOOLEAN, bucket=INT)]
        )

    def _stored(self, layers: Sequence[Layer]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema()).option(
            "basePath", self.path
        )
        return reader.parquet(*(layer.folder for layer in layers)).drop("batch")

    def _bucket(self) -> Column:
        return pmod(F.hash(lit(0), *self.bucket_by), lit(self.buckets))

    def _stamped(self, rows: DataFrame, batch_id: int) -> DataFrame:
        versioned_rows = conform_to_schema(
            rows.withColumn("batch_id", lit(batch_id)), self._stored_schema()
        )
        return versioned_rows.withColumn("bucket", self._bucket())

    def _newest(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        latest_batch_id = F.max("batch_id").over(Window.partitionBy(*self.keys))
        return (
            rows.withColumn("newest", latest_batch_id)
            .filter("batch_id = newest")
            .drop("newest")
        )
