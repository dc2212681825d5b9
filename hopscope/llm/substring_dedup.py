"""Exact substring deduplication: use suffix arrays to remove passages that also occur in an earlier document.

A corpus-wide suffix array does not fit on one machine, but only suffixes that share their first ``length`` bytes need
to be co-located. Texts are therefore split into :mod:`~hopscope.llm.fragments`, and each shard sorts its own suffixes
with :mod:`~hopscope.llm.bucket_refinement`. Hashes only select candidates; every match is verified byte by byte.

Fragments are shuffled in compressed blocks. A task writes at most ``fan_out`` blocks at a time to keep them large;
with more shards than that, the shuffle takes several hops. Fragments are deduplicated before every hop, so even a
passage that occurs in a third of all documents causes no skew. Every hop keeps its fragments on disk, so the corpus
is processed in as many passes as there are hops, each covering a subset of the fragments.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    flatten,
    isnotnull,
    lit,
    nvl,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hopscope.llm.batches import chunks, map_batches, concat_ranges, get_utf8_texts
from hopscope.llm.bucket_refinement import GRAM_BYTES, find_group_starts, sort_suffixes
from hopscope.llm.documents import ROW_KEY, select_keyed_texts
from hopscope.llm.fragments import FragmentPartitioner, get_text_buffer_and_offsets
from hopscope.llm.parcels import (
    MAX_TASKS,
    serialize_table,
    group_positions_by_shard,
    unpack,
)
from hopscope.plans.crowding import lookup_join
from hopscope.plans.lineage import scratch_table
from hopscope.plans.shaping import union_all
from hopscope.session import eager_shuffle_cleanup

TEXT_BYTES_PER_SHARD = 6 * 2**20
# Shards are searched one bucket at a time to keep suffix arrays small even if every fragment is a candidate.
BUCKETS_PER_SHARD = 16
FAN_OUT = 512
MIN_SAMPLE_HITS = 50
MAX_HOT_ANCHORS = 100_000
MAX_DOC_ID = 2**63 - 1
COMPRESSION_LEVEL = 5

SHUFFLE_BLOCK_SCHEMA = pa.schema({"shard": pa.int32(), "parcel": pa.binary()})
SPANS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
SPAN_TYPE = pa.struct([SPANS_SCHEMA.field("start"), SPANS_SCHEMA.field("end")])
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def _merge_overlapping_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans per document. Return each merged span's first input index and its end."""
    order = np.argsort(doc_indices << 32 | starts)
    running_max_end = np.maximum.accumulate((doc_indices << 32 | ends)[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (doc_indices << 32 | starts)[order[1:]] > running_max_end[:-1]
    return order[is_boundary[:-1]], running_max_end[is_boundary[1:]].astype(np.int32)


def _build_occurrence_spans(
    fragments: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Convert one relative span per fragment into merged document spans covering all of its occurrences."""
    occurrences = fragments["starts"].combine_chunks()
    rows = compute.list_parent_indices(occurrences).to_numpy()
    offsets = occurrences.flatten().to_numpy()
    ids, hashes = (
        fragments[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in ROW_KEY
    )
    doc_indices = np.unique(ids.astype(np.int64) << 32 | hashes, return_inverse=True)[1]
    starts = offsets + starts[rows]
    ends = offsets + ends[rows]
    first_indices, ends = _merge_overlapping_spans(doc_indices[rows], starts, ends)
    return pa.table(
        [
            *fragments.select(ROW_KEY).take(rows[first_indices]).columns,
            starts[first_indices],
            ends,
        ],
        SPANS_SCHEMA,
    )


def _get_min_id_per_text(
    fragments: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each fragment's index into them, and the minimum ``doc_id`` per text."""
    encoded = fragments["text"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), MAX_DOC_ID)
    np.minimum.at(min_ids, codes, fragments["doc_id"].to_numpy())
    return encoded.dictionary, codes, min_ids


def _find_duplicate_windows(fragments: pa.Table, length: int) -> pa.Table:
    """Use a suffix array to find the spans of windows that also occur in a document with a smaller id."""
    distinct_texts, codes, min_ids = _get_min_id_per_text(fragments)
    text, text_offsets = get_text_buffer_and_offsets(distinct_texts)
    counts = np.diff(text_offsets) - length + 1
    is_window = np.zeros(len(text), bool)
    is_window[concat_ranges(text_offsets[:-1], counts)] = True
    suffixes = sort_suffixes(text, length)
    suffixes = suffixes[is_window[suffixes]]
    group_starts = find_group_starts(text, suffixes, length)
    window_min_ids = np.repeat(min_ids, np.diff(text_offsets))
    group_sizes = np.diff(group_starts, append=len(suffixes))
    window_min_ids[suffixes] = np.repeat(
        np.minimum.reduceat(window_min_ids[suffixes], group_starts), group_sizes
    )

    windows = concat_ranges(text_offsets[codes], counts[codes])
    rows = np.repeat(np.arange(len(codes)), counts[codes])
    is_duplicate = window_min_ids[windows] < fragments["doc_id"].to_numpy()[rows]
    rows = rows[is_duplicate]
    offsets = windows[is_duplicate] - text_offsets[codes[rows]]
    bounds = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
    # All windows of a fragment overlap at its anchor, so the duplicate windows form a single span.
    return _build_occurrence_spans(
        fragments.take(rows[bounds[:-1]]),
        offsets[bounds[:-1]],
        offsets[bounds[1:] - 1] + length,
    )


def _build_shuffle_block(
    table: pa.Table, origin: str, first_shard: int, choices: int
) -> dict:
    """Serialize a block for one of ``choices`` consecutive shards, chosen deterministically across task retries."""
    return {
        "shard": first_shard + crc32(origin.encode()) % choices,
        "parcel": serialize_table(table, COMPRESSION_LEVEL),
    }


def _partition_fragments(
    fragments: pa.Table, origin: str, shards: int, width: int
) -> Iterator[dict]:
    """Yield a block per range of ``width`` shards. Duplicate fragments in later documents are sent as spans only."""
    _, codes, min_ids = _get_min_id_per_text(fragments)
    is_duplicate = min_ids[codes] < fragments["doc_id"].to_numpy()
    if is_duplicate.any():
        duplicates = fragments.filter(is_duplicate)
        sizes = compute.binary_length(duplicates["text"]).to_numpy()
        yield _build_shuffle_block(
            _build_occurrence_spans(duplicates, np.zeros_like(sizes), sizes),
            origin,
            0,
            shards,
        )
    original_rows = np.flatnonzero(~is_duplicate)
    targets = fragments["home"].to_numpy()[original_rows] // (BUCKETS_PER_SHARD * width)
    min_target = int(targets.min())
    for target, indices in group_positions_by_shard(targets - min_target):
        first_shard = (min_target + target) * width
        yield _build_shuffle_block(
            fragments.take(original_rows[indices]),
            origin,
            first_shard,
            min(width, shards - first_shard),
        )


def _deserialize_blocks(blocks: pa.Table) -> Iterator[tuple[bool, pa.Table]]:
    """Yield a shard's blocks as ``(is_fragment_table, table)``: at most one span table and one fragment table."""
    tables = {}
    for table in map(unpack, blocks["parcel"]):
        tables.setdefault("text" in table.column_names, []).append(table)
    for is_fragment_table in list(tables):
        yield is_fragment_table, pa.concat_tables(
            tables.pop(is_fragment_table)
        ).combine_chunks()


def _at_shards(
    parcels: DataFrame,
    shards: int,
    step: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    partitioned_df = parcels.repartitionById(min(shards, MAX_TASKS), "shard")
    return partitioned_df.groupBy("shard").applyInArrow(step, from_arrow_schema(schema))


def _shuffle_one_hop(parcels: DataFrame, shards: int, width: int) -> DataFrame:
    """Shuffle each fragment into the range of ``width`` shards that contains its target bucket."""

    def repartition_blocks(blocks: pa.Table) -> pa.Table:
        output_blocks = []
        origin = str(blocks["shard"][0])
        for is_fragment_table, table in _deserialize_blocks(blocks):
            output_blocks += (
                _partition_fragments(table, origin, shards, width)
                if is_fragment_table
                else [_build_shuffle_block(table, origin, 0, shards)]
            )
        return pa.Table.from_pylist(output_blocks, SHUFFLE_BLOCK_SCHEMA)

    return _at_shards(parcels, shards, repartition_blocks, SHUFFLE_BLOCK_SCHEMA)


def _find_repeated_spans(
    texts: DataFrame, partitioner: FragmentPartitioner, fan_out: int
) -> DataFrame:
    shards = partitioner.homes // BUCKETS_PER_SHARD
    widths = [1]
    while widths[0] * fan_out < shards:
        widths.insert(0, widths[0] * fan_out)

    def build_fragment_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index, fragments in enumerate(
            table for chunk in chunks(batches) for table in partitioner.fragments(chunk)
        ):
            origin = f"{TaskContext.get().partitionId()} {index}"
            yield pa.RecordBatch.from_pylist(
                [*_partition_fragments(fragments, origin, shards, widths[0])],
                SHUFFLE_BLOCK_SCHEMA,
            )

    def find_shard_duplicates(blocks: pa.Table) -> pa.Table:
        span_tables = [SPANS_SCHEMA.empty_table()]
        for is_fragment_table, table in _deserialize_blocks(blocks):
            if is_fragment_table:
                candidates = table.filter(partitioner.may_share_a_window(table))
                buckets = group_positions_by_shard(
                    candidates["home"].to_numpy() % BUCKETS_PER_SHARD
                )
                span_tables += [
                    _find_duplicate_windows(
                        candidates.take(indices), partitioner.length
                    )
                    for _, indices in buckets
                ]
            else:
                span_tables.append(table)
        return pa.concat_tables(span_tables)

    # Row order determines which duplicates are combined, so sort to make task retries produce the same output.
    blocks_df = map_batches(
        texts.sortWithinPartitions(*ROW_KEY),
        build_fragment_blocks,
        from_arrow_schema(SHUFFLE_BLOCK_SCHEMA),
    )
    for width in widths[1:]:
        blocks_df = _shuffle_one_hop(blocks_df, shards, width)
    return _at_shards(blocks_df, shards, find_shard_duplicates, SPANS_SCHEMA)


def _checkpoint_spans_by_document(spans: DataFrame) -> DataFrame:
    """Checkpoint each document's spans as ``found``, then free the fragment shuffle files on the executors."""
    collected_spans = collect_list(struct("start", "end")).alias("found")
    with eager_shuffle_cleanup(spans.sparkSession):
        return scratch_table(
            spans.repartition(*ROW_KEY).groupBy(*ROW_KEY).agg(collected_spans)
        )


def find_hot_anchors(texts: DataFrame, length: int, limit: int) -> np.ndarray:
    """Return the sorted hashes of anchors with at least ``limit`` distinct fragments, estimated from a sample."""
    partitioner = FragmentPartitioner(length)
    fraction = min(1.0, MIN_SAMPLE_HITS / limit)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in (
            table for chunk in chunks(batches) for table in partitioner.fragments(chunk)
        ):
            anchors = partitioner.anchor_hashes(fragments).view(np.int64)
            contents = fragments["text"].cast(pa.binary())
            yield from pa.table({"anchor": anchors, "text": contents}).to_batches()

    fragments_df = (
        texts.sample(fraction, seed=0)
        .mapInArrow(extract_anchors, "anchor long, text binary")
        .distinct()
    )
    hot_anchors_df = (
        fragments_df.groupBy("anchor")
        .count()
        .where(col("count") >= limit * fraction)
        .orderBy(desc("count"))
    )
    return np.sort(
        np.array(
            [row.anchor for row in hot_anchors_df.take(MAX_HOT_ANCHORS)], np.int64
        ).view(np.uint64)
    )


def _assign_document_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign a non-null key to each row, and return both all rows and the deduplicated rows.

    The key is shuffled with every fragment, so ``text_hash`` is 0 unless the id is duplicated.
    """
    rows_df = select_keyed_texts(docs).withColumns(
        {"given_id": col("doc_id"), "doc_id": nvl("doc_id", lit(MAX_DOC_ID))}
    )
    duplicate_ids_df = scratch_table(
        rows_df.groupBy("doc_id").count().where("count > 1")
    )
    is_duplicate_id = isnotnull("count")
    keyed_df = lookup_join(
        rows_df,
        duplicate_ids_df,
        "doc_id",
        num_duplicate_ids := duplicate_ids_df.count(),
        "text_hash",
        "left",
    )
    keyed_df = keyed_df.withColumn(
        "text_hash", when(is_duplicate_id, xxhash64("text")).otherwise(0)
    )
    distinct_df = (
        keyed_df.where(~is_duplicate_id).union(
            keyed_df.where(is_duplicate_id).distinct()
        )
        if num_duplicate_ids
        else keyed_df
    )
    return keyed_df.drop("count"), distinct_df.select(*ROW_KEY, "text")


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        doc_indices = np.repeat(
            np.arange(len(chunk)), chunk["found"].value_lengths().fill_null(0)
        )
        starts, ends = (
            field.to_numpy() for field in chunk["found"].flatten().flatten()
        )
        first_indices, ends = _merge_overlapping_spans(doc_indices, starts, ends)
        starts = starts[first_indices]
        offsets = np.searchsorted(doc_indices[first_indices], np.arange(len(chunk) + 1))
        texts, deduped_texts = get_utf8_texts(chunk), []
        for text, (first, stop) in zip(texts, pairwise(offsets.tolist())):
            retained_ranges = zip(
                [0, *ends[first:stop].tolist()],
                [*starts[first:stop].tolist(), len(text)],
            )
            deduped_texts.append(
                b"".join(text[start:end] for start, end in retained_ranges)
            )
        spans = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([starts, ends], fields=list(SPAN_TYPE))
        )
        yield pa.record_batch(
            [chunk["given_id"], [*map(len, texts)], spans, deduped_texts], RESULT_SCHEMA
        )


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = TEXT_BYTES_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes`` (UTF-8 text size), the maximal removed ``spans`` as
    ``start`` and ``end`` (zero-based, end-exclusive) and the remaining bytes in ``kept``. That column is binary
    because a span boundary can fall inside a character. Substrings never cross documents, may overlap, and are
    matched against the original input rather than the deduplicated output.

    Null text is treated as empty, and texts are never truncated. A null id is treated as the maximum id. Rows with
    the same id, including duplicate rows, are not deduplicated against each other, nor is a text against itself.
    ``shard_bytes`` and ``fan_out`` do not affect the result.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    if length < GRAM_BYTES or not 2 <= fan_out <= 2**16:
        raise ValueError(
            f"length must be {GRAM_BYTES} or more, and fan_out from 2 to 65,536"
        )
    (rows_df, texts_df), text_bytes = (
        _assign_document_keys(docs),
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0,
    )
    num_passes = next(
        hops for hops in count(1) if hops * fan_out**hops * shard_bytes >= text_bytes
    )
    shards = max(
        ceil(text_bytes / num_passes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    hot_anchors = find_hot_anchors(
        texts_df, length, limit=max(shard_bytes // (2 * length), 2)
    )
    partitioners = (
        FragmentPartitioner(
            length, shards * BUCKETS_PER_SHARD, hot_anchors, num_passes, pass_index
        )
        for pass_index in range(num_passes)
    )
    pass_spans_df = union_all(
        [
            _checkpoint_spans_by_document(
                _find_repeated_spans(texts_df, partitioner, fan_out)
            )
            for partitioner in partitioners
        ]
    )
    spans_df = (
        pass_spans_df.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(flatten(collect_list("found")).alias("found"))
    )
    return map_batches(
        rows_df.join(spans_df, list(ROW_KEY), "left").drop(*ROW_KEY),
        _remove_spans,
        from_arrow_schema(RESULT_SCHEMA),
    )
