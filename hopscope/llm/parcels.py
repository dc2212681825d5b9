"""Aggregation and joins for sharded count tables that are too large for one machine.

Scoring needs a model lookup for every word or byte of a corpus. One Spark row per lookup would shuffle many times
the size of the text, so each task batches its data for a shard into one payload: a small compressed table.
Hot shards are replicated across several salts, and a task streams each salt's payloads against one replica.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    split,
)

from hopscope.llm.batches import map_batches

PAYLOAD_SCHEMA = "shard long, origin long, parcel binary"
MERGE_AFTER_ROWS = 500_000
SALTS_PER_CORE = 16
MAX_SALT_LOAD_FACTOR = 16
# Above this limit, a task processes multiple shards or salts sequentially.
MAX_TASKS = 100_000

RequestHandler = Callable[[int, pa.Table], pa.RecordBatch]


def serialize_table(table: pa.Table, compression_level: int = 1) -> bytes:
    """Serialize a table to Parquet bytes. A ``key`` column compresses best when sorted."""
    encodings = {}
    for name, dtype in zip(table.column_names, table.schema.types):
        if name == "key":
            encodings[name] = (
                "DELTA_BINARY_PACKED"
                if pa.types.is_integer(dtype)
                else "DELTA_BYTE_ARRAY"
            )
        elif pa.types.is_large_binary(dtype):
            encodings[name] = "DELTA_LENGTH_BYTE_ARRAY"
        elif pa.types.is_list(dtype):
            encodings[f"{name}.list.element"] = "BYTE_STREAM_SPLIT"
        elif pa.types.is_integer(dtype) or pa.types.is_floating(dtype):
            encodings[name] = "BYTE_STREAM_SPLIT"
    sink = pa.BufferOutputStream()
    parquet.write_table(
        table,
        sink,
        compression="zstd",
        compression_level=compression_level,
        use_dictionary=False,
        column_encoding=encodings,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack(parcel: pa.BinaryScalar) -> pa.Table:
    """Deserialize a Parquet payload into a table."""
    return parquet.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(
        use_threads=False
    )


def build_payloads(
    origin: int, tables: Iterable[tuple[int, pa.Table]]
) -> pa.RecordBatch:
    """Build ``PAYLOAD_SCHEMA`` rows from one or more (shard id, table) pairs."""
    shards, payloads = zip(
        *((shard, serialize_table(table)) for shard, table in tables)
    )
    return pa.record_batch(
        {"shard": shards, "origin": [origin] * len(shards), "parcel": payloads}
    )


def group_positions_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct id in ``shards`` with its positions in ascending order. Ids must be below 65,536."""
    order = np.argsort(shards.astype(np.uint16), kind="stable")
    sizes = np.bincount(shards)
    return (
        (shard, indices)
        for shard, indices in enumerate(np.split(order, np.cumsum(sizes)[:-1]))
        if len(indices)
    )


def build_count_payloads(
    origin: int, counts: pa.Table, shards: np.ndarray
) -> pa.RecordBatch:
    """Partition a table of ``key`` and ``count`` into one payload per shard, given each row's shard id."""
    return build_payloads(
        origin,
        (
            (shard, counts.take(indices))
            for shard, indices in group_positions_by_shard(shards)
        ),
    )


def sum_counts_by_key(partial_counts: Iterable[pa.Table]) -> pa.Table:
    """Sum ``count`` by ``key`` across one or more tables and sort by key. Memory scales with the distinct key count."""

    def aggregate(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"key": sums["key"], "count": sums["count_sum"]})

    buffered, pending_rows = [], 0
    for table in partial_counts:
        buffered.append(table)
        pending_rows += len(table)
        if pending_rows > max(MERGE_AFTER_ROWS, len(buffered[0])):
            buffered, pending_rows = [aggregate(buffered)], 0
    return aggregate(buffered).sort_by("key").combine_chunks()


def _lookup_by_shard(values: Iterable[int], default: int) -> Column:
    lookup = split(lit(",".join(map(str, values))), ",").cast("array<int>")
    return coalesce(get(lookup, "shard"), lit(default))


class SaltPlan(NamedTuple):
    """The number of salts for a row's shard (``count``), all earlier shards (``before``) and all shards (``total``)."""

    count: Column
    before: Column
    total: int


def plan_salts(
    spark: SparkSession, loads: Mapping[int, float], load_per_salt: float
) -> SaltPlan:
    """Choose the number of salts for each shard from its expected load, defaulting to one if the load is unknown.

    Each salt requires a replica of its shard, so with many salts per core the load per salt is raised, up to a cap.
    """
    target_salts = SALTS_PER_CORE * spark.sparkContext.defaultParallelism
    load_per_salt = min(
        max(load_per_salt, sum(loads.values()) / target_salts),
        MAX_SALT_LOAD_FACTOR * load_per_salt,
    )
    counts = [
        max(1, ceil(loads.get(shard, 0) / load_per_salt))
        for shard in range(max(loads, default=0) + 1)
    ]
    return SaltPlan(
        _lookup_by_shard(counts, 1),
        _lookup_by_shard(accumulate(counts, initial=0), 0),
        sum(counts),
    )


def _group_by_salt(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple[int, pa.Table]]]]:
    """Group a sorted partition by shard and salt, yielding each group's shard id and (origin, table) pairs."""
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_pylist() for name in ("shard", "lane", "origin")),
            batch["parcel"],
        )
    )
    for (shard, _), group in groupby(rows, itemgetter(0, 1)):
        yield shard, ((origin, unpack(payload)) for _, _, origin, payload in group)


def _add_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    return df.select(
        "shard",
        "origin",
        "parcel",
        pmod(F.hash("origin", "shard"), n_salts).alias("lane"),
    )


def merge_counts(counts: DataFrame, salt_plan: SaltPlan | None = None) -> DataFrame:
    """Merge partial ``counts`` into one payload per shard, pre-aggregating by salt if ``salt_plan`` is given."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, payloads in _group_by_salt(batches):
            yield build_payloads(
                0, [(shard, sum_counts_by_key(table for _, table in payloads))]
            )

    for n_salts in ([] if salt_plan is None else [salt_plan.count]) + [lit(1)]:
        salted = _add_salt(counts, n_salts).repartition("shard", "lane")
        counts = map_batches(
            salted.sortWithinPartitions("shard", "lane"),
            merge_partition,
            PAYLOAD_SCHEMA,
        )
    return counts


def join_shards(
    shards: DataFrame,
    requests: DataFrame,
    salt_plan: SaltPlan,
    make_handler: Callable[[pa.Table | None], RequestHandler],
    schema: str,
) -> DataFrame:
    """Process each payload in ``requests`` against its shard's single payload in ``shards``, using a salted join.

    ``make_handler`` takes the shard's table (None if missing) and returns a function of a request's origin and table.
    """

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, payloads in _group_by_salt(batches):
            counts = handler = None
            for origin, table in payloads:
                if origin is None:
                    counts = table
                else:
                    handler = handler or make_handler(counts)
                    yield handler(origin, table)

    replicas = shards.select(
        "shard", "parcel", explode(sequence(lit(0), salt_plan.count - 1)).alias("lane")
    )
    return (
        _add_salt(requests, salt_plan.count)
        .unionByName(replicas, allowMissingColumns=True)
        .repartitionById(
            min(salt_plan.total, MAX_TASKS), salt_plan.before + col("lane")
        )
        .sortWithinPartitions("shard", "lane", asc_nulls_first("origin"))
        .transform(map_batches, handle_requests, schema)
    )
