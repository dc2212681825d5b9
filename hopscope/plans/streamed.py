"""Stream large values in chunks and sorted groups row by row to Python; ``applyInPandas`` would load them in full."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    inline,
    length,
    lit,
    sequence,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopscope.session import ARROW_BATCH_BYTES, limit_arrow_batch_size

Transform = Callable[[Iterable[tuple]], Iterator[tuple]]

ROWS_PER_BATCH = 256
SLICE_BYTES = 2**20

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_binary_content(rows: DataFrame) -> DataFrame:
    """Split each binary ``content`` into consecutive rows of up to 1 MiB. All but the last have ``is_continued`` set.

    An Arrow batch holds at least one row, so batch size limits alone cannot stop Python loading a large value in full.
    """

    def split_into_chunks(content: Column) -> Column:
        def extract_chunk(start: Column) -> Column:
            is_continued = length(content) - start >= SLICE_BYTES
            return struct(
                substring(content, start, SLICE_BYTES).alias("content"),
                is_continued.alias("is_continued"),
            )

        return F.transform(
            sequence(lit(1), greatest(length(content), lit(1)), lit(SLICE_BYTES)),
            extract_chunk,
        )

    # Bind the content to a lambda argument: a column reference would copy it out of the row once per chunk.
    return rows.select(
        *rows.drop("content").columns,
        inline(F.transform(array("content"), split_into_chunks)[0])
    )


def iter_bounded_batches(
    rows: Iterable[tuple], max_rows: int, get_row_size: Callable[[tuple], int]
) -> Iterator[list[tuple]]:
    """Yield batches of rows, flushing each once it reaches ``max_rows`` rows or ``ARROW_BATCH_BYTES`` bytes."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += get_row_size(row)
        if len(batch) >= max_rows or batch_bytes >= ARROW_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def map_partition_rows(rows: DataFrame, transform: Transform, schema: str) -> DataFrame:
    """Apply ``transform`` to each partition's row tuples, streaming input and output in batches of a few megabytes."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for output_rows in iter_bounded_batches(
            results, ROWS_PER_BATCH, lambda row: sum(map(sys.getsizeof, row))
        ):
            yield pa.RecordBatch.from_arrays(
                list(zip(*output_rows)), schema=arrow_schema
            )

    return rows.mapInArrow(transform_batches, schema)


def map_sorted_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    values: Sequence[str],
    transform: Transform,
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to ``(*keys, *values)`` tuples. Each key's rows are contiguous and sorted by ``order``."""
    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, order)
    return map_partition_rows(sorted_rows.select(*keys, *values), transform, schema)
