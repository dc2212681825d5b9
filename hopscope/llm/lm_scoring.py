"""Score every document with a context-tree model of the corpus and a word unigram baseline.

Both models are sharded and trained on all training text. The corpus is split into blocks, and each block counts its
distinct keys (byte n-grams or words). These partial counts are merged to build the model, then joined to the model
to look up only the values each block needs. Each key is shuffled once per block, regardless of its frequency.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, log10

from hopscope.llm import context_tree
from hopscope.llm.batches import lengths_to_offsets, chunks, split_words, get_utf8_texts
from hopscope.llm.parcels import (
    PAYLOAD_SCHEMA,
    RequestHandler,
    join_shards,
    plan_salts,
    merge_counts,
    serialize_table,
    sum_counts_by_key,
    build_count_payloads,
    unpack,
)
from hopscope.plans.lineage import scratch_table
from hopscope.plans.shaping import union_all

BLOCK_BYTES = 16 * 2**20
SLICE_BYTES = 2 * 2**20
PARCEL_BYTES_PER_LANE = 32 * 2**20
MAX_SHARDS = 2**15
SCORES_SCHEMA = "doc_id long, trained_on boolean, n_bytes long, score double, n_tokens long, n_known long, base_score double"


class KeyExtractor(NamedTuple):
    """Functions that extract a model's keys and per-text offsets from texts, and hash those keys for sharding."""

    keys_of: Callable[[list[bytes]], tuple[pa.Array, np.ndarray]]
    hashes_of: Callable[[pa.ChunkedArray], np.ndarray]


def _extract_byte_keys(texts: list[bytes], depth: int) -> tuple[pa.Array, np.ndarray]:
    ngrams = [context_tree.extract_byte_ngrams(text, depth) for text in texts]
    return pa.array(np.concatenate(ngrams)), lengths_to_offsets([*map(len, ngrams)])


def _extract_word_keys(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    words = split_words([text + b" " + context_tree.BOUNDARY_BYTE for text in texts])
    return words.values.cast(pa.binary()), words.borders


def _hash_words(words: pa.ChunkedArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh32_intdigest, words.to_pylist()), np.int64, len(words)
    )


def _blocks(docs: DataFrame, train_filter: Column, block_bytes: int) -> DataFrame:
    """Serialize normalized texts into blocks, materialized so that block ids stay stable across later stages."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunk in enumerate(
            chunks(batches, block_bytes), start=TaskContext.get().partitionId() << 32
        ):
            texts = pa.array(
                [b" ".join(text.lower().split()) for text in get_utf8_texts(chunk)],
                pa.binary(),
            )
            block = pa.table(chunk.drop_columns("text")).append_column("text", texts)
            yield pa.record_batch(
                {"origin": [block_id], "parcel": [serialize_table(block)]}
            )

    df = docs.select(
        col("doc_id").cast("long"),
        coalesce(train_filter, lit(False)).alias("trained_on"),
        "text",
    )
    return scratch_table(df.mapInArrow(build_blocks, "origin long, parcel binary"))


def _count_keys_per_slice(
    block: pa.Table, extractor: KeyExtractor
) -> Iterator[pa.Table]:
    for chunk in chunks(block.to_batches(), SLICE_BYTES):
        keys, offsets = extractor.keys_of(get_utf8_texts(chunk))
        encoded = keys.dictionary_encode()
        is_training = np.repeat(
            chunk["trained_on"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        counts = np.bincount(
            encoded.indices.to_numpy()[is_training], minlength=len(encoded.dictionary)
        )
        yield pa.table({"key": encoded.dictionary, "count": counts})


def _look_up(model: pa.Table) -> RequestHandler:
    keys, values = (column.combine_chunks() for column in model.columns)
    sorted_keys = keys.to_numpy(zero_copy_only=False)

    def handle_request(origin: int, request: pa.Table) -> pa.RecordBatch:
        matched = values.take(np.searchsorted(sorted_keys, request["key"].to_numpy()))
        return pa.record_batch(
            {
                "origin": [origin],
                "parcel": [
                    serialize_table(pa.table({"key": request["key"], "value": matched}))
                ],
            }
        )

    return handle_request


class KeyCounts:
    """The keys of all blocks, with their ``counts`` in the training text."""

    def __init__(
        self, blocks: DataFrame, extractor: KeyExtractor, n_shards: int
    ) -> None:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for origin, payload in zip(
                    batch["origin"].to_pylist(), batch["parcel"]
                ):
                    counts = sum_counts_by_key(
                        _count_keys_per_slice(unpack(payload), extractor)
                    )
                    yield build_count_payloads(
                        origin, counts, extractor.hashes_of(counts["key"]) % n_shards
                    )

        self._tallies = scratch_table(
            blocks.mapInArrow(count_partition, PAYLOAD_SCHEMA).withColumn(
                "size", length("parcel")
            )
        )
        loads = dict(self._tallies.groupBy("shard").sum("size").take(n_shards))
        self._lanes = plan_salts(blocks.sparkSession, loads, PARCEL_BYTES_PER_LANE)
        has_hot_shard = max(loads.values(), default=0) > PARCEL_BYTES_PER_LANE
        self.counts = scratch_table(
            merge_counts(self._tallies, self._lanes if has_hot_shard else None)
        )

    def fetch(self, model: DataFrame) -> DataFrame:
        """Look up each block's keys in ``model`` and return key/value payloads tagged with the block id (``origin``)."""
        return join_shards(
            model, self._tallies, self._lanes, _look_up, "origin long, parcel binary"
        )


def _count_total_and_distinct_tokens(counts: DataFrame) -> tuple[int, int]:
    """Return the total and distinct training token counts."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            shard_counts = unpack(payload)["count"].to_numpy()
            yield pa.record_batch(
                {
                    "tokens": [shard_counts.sum()],
                    "different": [np.count_nonzero(shard_counts)],
                }
            )

    return tuple(
        counts.mapInArrow(summarize_shards, "tokens long, different long")
        .groupBy()
        .sum()
        .fillna(0)
        .first()
    )


def _lookup_values_by_text(
    block: pa.Table, extractor: KeyExtractor, lookup: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of a block, yield the lookup value of every key and the per-text offsets."""
    lookup_keys = lookup["key"].combine_chunks()
    values = lookup["value"].to_numpy().astype(np.float64)
    for chunk in chunks(block.to_batches(), SLICE_BYTES):
        keys, offsets = extractor.keys_of(get_utf8_texts(chunk))
        yield values[compute.index_in(keys, lookup_keys).to_numpy()], offsets


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    depth: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows matching ``train_filter`` and score all rows.

    Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end-of-text token. Returns,
    for every row, ``doc_id``, ``trained_on`` and:

    - ``score``: the log10 probability of the space-joined words and the end token, under context-tree weighting over
      up to ``depth`` preceding bytes; ``n_bytes``, including the end token; and the code length, ``bits_per_byte``;
    - ``base_score``: the sum over the tokens of log10((c + 0.5) / (N + 0.5 (V + 1))), where c is a token's training
      count, N is ``train_tokens`` and V is the vocabulary size; ``n_tokens``; and ``n_known``, the number with c > 0.

    A null text has only the end token, and a null filter value counts as false. Duplicate rows are kept in training
    and scoring, and ids pass through unchanged. With no training text, every byte costs eight bits. A text is never
    split across blocks, and ``block_bytes`` does not affect the results.
    Extra columns are ignored regardless of their names, and empty input produces empty output.
    """
    if not context_tree.SHARD_DEPTH <= depth <= context_tree.MOST_DEPTH:
        raise ValueError(
            f"depth must be from {context_tree.SHARD_DEPTH} to {context_tree.MOST_DEPTH} bytes"
        )
    byte_extractor = KeyExtractor(
        partial(_extract_byte_keys, depth=depth),
        lambda keys: context_tree.hash_contexts(keys.to_numpy(), depth),
    )
    word_extractor = KeyExtractor(_extract_word_keys, _hash_words)
    blocks = _blocks(docs, train_filter, block_bytes)
    # Distinct keys grow roughly as the square root of the corpus size (Heaps' law), so shard size stays about constant.
    n_shards = min(ceil(4 * sqrt(blocks.count() or 1)), MAX_SHARDS)
    ngrams = KeyCounts(blocks, byte_extractor, n_shards)
    words = KeyCounts(blocks, word_extractor, n_shards)
    train_tokens, vocab_size = _count_total_and_distinct_tokens(words.counts)

    def score_block(payloads: pa.Table) -> pa.Table:
        block, log_prob_table, word_counts = (
            pa.concat_tables(
                map(
                    unpack,
                    payloads["parcel"].filter(compute.equal(payloads["part"], part)),
                )
            )
            for part in range(3)
        )
        byte_stats = [
            (np.diff(offsets), np.add.reduceat(log_probs, offsets[:-1]))
            for log_probs, offsets in _lookup_values_by_text(
                block, byte_extractor, log_prob_table
            )
        ]
        word_stats = [
            (
                np.diff(offsets),
                np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
                np.add.reduceat(
                    np.log10((counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))),
                    offsets[:-1],
                ),
            )
            for counts, offsets in _lookup_values_by_text(
                block, word_extractor, word_counts
            )
        ]
        columns = [
            block["doc_id"],
            block["trained_on"],
            *map(np.concatenate, [*zip(*byte_stats), *zip(*word_stats)]),
        ]
        return pa.table(
            columns, [field.split()[0] for field in SCORES_SCHEMA.split(",")]
        )

    model = context_tree.compute_log_probabilities(ngrams.counts, depth)
    parts = [blocks, ngrams.fetch(model), words.fetch(words.counts)]
    return (
        union_all(
            [
                part.withColumn("part", lit(part_id))
                for part_id, part in enumerate(parts)
            ]
        )
        .groupBy("origin")
        .applyInArrow(score_block, SCORES_SCHEMA)
        .withColumn("train_tokens", lit(train_tokens).cast("long"))
        .withColumn("bits_per_byte", -col("score") / log10(lit(2)) / col("n_bytes"))
    )
