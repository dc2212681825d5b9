"""Utilities for processing text in size-bounded Arrow batches within Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Resource = TypeVar("Resource")

CHUNK_BYTES = 4 * 2**20
# Estimated per-row overhead, so that chunks of empty texts are also bounded in size.
ROW_OVERHEAD_BYTES = 32
WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, ending each chunk with the row that reaches or exceeds ``chunk_bytes``."""
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            compute.binary_length(batch["text"]).fill_null(0).to_numpy()
            + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], chunk_bytes
    if pending:
        yield pa.concat_batches(pending)


def get_utf8_texts(rows: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in rows["text"].cast(pa.large_binary()).to_pylist()]


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` with ``mapInArrow`` and release freed memory to the OS at the end of each task.

    Spark reuses Python workers across jobs, and their allocators retain freed memory. Without an explicit release,
    each idle worker would stay at the peak memory usage of its largest task.
    """

    def run_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        _release_free_memory()

    return rows.mapInArrow(run_and_release_memory, schema)


def map_texts(
    rows: DataFrame,
    transform: Callable[[list[bytes]], Sequence],
    added_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_ddl``, computed per chunk by ``transform`` without a shuffle."""
    passthrough_schema = rows.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)])
    names = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_bytes):
            yield pa.record_batch(
                [*(chunk[name] for name in names), *transform(get_utf8_texts(chunk))],
                arrow_schema,
            )

    return map_batches(rows, transform_batches, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Resource], *args: object
) -> Callable[[], Resource]:
    """Broadcast ``args`` and return a getter that lazily builds ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"settings": args})

    def get_resource() -> Resource:
        # A worker evicts a broadcast on its first task that doesn't use it, freeing the resource if it has no cycles.
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["settings"])
        return broadcast.value["built"]

    return get_resource


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class WordBatch(NamedTuple):
    """Words from a batch of texts. The words of text ``i`` are ``values[borders[i]:borders[i + 1]]``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts, where text ``i`` starts at ``origins[i]``.
    """

    values: pa.Array
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, lower: bool = True
) -> WordBatch:
    """Split texts on the ASCII ``separators`` and always on spaces. ``lower`` lowercases A-Z only."""
    all_bytes = bytes(range(256))
    translation_table = (all_bytes.lower() if lower else all_bytes).translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    buffer = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(buffer, np.uint8) != SPACE
    boundaries = np.append(np.flatnonzero(in_word[1:] != in_word[:-1]) + 1, len(buffer))
    words_and_gaps = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(buffer)],
    )
    word_starts = boundaries[:-1:2]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
    return WordBatch(
        words,
        np.searchsorted(word_starts, text_offsets),
        word_starts,
        boundaries[1::2],
        text_offsets,
    )
