"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from sharded counts.

Each byte is decomposed into eight binary decisions, with a separate tree for every prefix of preceding bits. A node
at depth d represents the d preceding bytes. Its weighted probability is the mean of its Krichevsky-Trofimov (KT)
estimate and the product of its children's weighted probabilities, which mixes over all depths. Neither term depends
on data order, so counts are sufficient. Each byte is scored as if it were the next one after all the training text.

An n-gram is packed into one integer: a byte followed by its context, most recent byte first. N-grams are sharded by
their two most recent context bytes, so each subtree rooted at depth 2 lies within one shard. Only the top two levels
are shared across shards, and they have at most 257 x 255 nodes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscope.llm.parcels import PAYLOAD_SCHEMA, build_payloads, unpack

# Marks the end of a text and pads the context of its first bytes. This byte never occurs in UTF-8.
BOUNDARY_BYTE = b"\xff"
SHARD_DEPTH, MOST_DEPTH = 2, 6
# Knuth's multiplicative hash constant, which spreads adjacent contexts across shards.
HASH_MULTIPLIER = 2_654_435_761


def extract_byte_ngrams(text: bytes, depth: int) -> np.ndarray:
    """Return the packed n-gram for each byte of ``text`` and for the end-of-text marker."""
    windows = np.ndarray(
        len(text) + 1, "<u8", BOUNDARY_BYTE * 7 + text + BOUNDARY_BYTE, strides=1
    )
    return (windows >> 8 * (7 - depth)).view(np.int64)


def hash_contexts(ngrams: np.ndarray, depth: int) -> np.ndarray:
    """Return a non-negative hash of the context bytes that form each n-gram's shard key."""
    return (
        ngrams >> 8 * (depth - SHARD_DEPTH) & 256**SHARD_DEPTH - 1
    ) * HASH_MULTIPLIER >> 16


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([*map(math.lgamma, encoded.dictionary.to_pylist())])[
        encoded.indices.to_numpy()
    ]


class Level(NamedTuple):
    """The sorted nodes at one depth. Each key is a context, then a byte holding a sentinel 1 bit and the bit prefix.

    ``weighted`` is the log weighted probability, and ``trust`` is the mixture weight of the node's own KT estimate.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None = None,
    ) -> "Level":
        """Build a level from its bit counts and, for non-leaf levels, the sums of its children's ``weighted``."""
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1.0)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_total = np.logaddexp(log_kt, log_children)
        return cls(
            nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def parent_sums(self) -> tuple[np.ndarray, ...]:
        """Return the parent nodes, with ``zeros``, ``ones`` and ``weighted`` summed by parent."""
        return _sum_by_key(
            self.nodes >> 16 << 8 | self.nodes & 255,
            self.zeros,
            self.ones,
            self.weighted,
        )

    def predict(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with ``child_probs`` from the level below."""
        indices = np.searchsorted(self.nodes, nodes)
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        weight = self.trust[indices]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probs
        )


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, *(
        np.bincount(inverse, column, len(unique_keys)) for column in columns
    )


def _iter_bit_decisions(
    shard: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray], list[Level]]]:
    """For each of the eight bit positions, yield every n-gram's bit and nodes and the shard's levels, deepest first."""
    ngrams = shard["key"].to_numpy()
    counts = shard["count"].to_numpy()
    marked_bytes = ngrams >> 8 * depth | 256
    contexts = ngrams & 256**depth - 1
    for remaining_bits in range(8, 0, -1):
        bits = marked_bytes >> remaining_bits - 1 & 1
        path = [
            contexts >> 8 * height << 8 | marked_bytes >> remaining_bits
            for height in range(depth + 1)
        ]
        levels = [Level.of(*_sum_by_key(path[0], counts * (1 - bits), counts * bits))]
        for _ in range(depth - SHARD_DEPTH):
            levels.append(Level.of(*levels[-1].parent_sums()))
        yield bits, path, levels


def compute_log_probabilities(counts_df: DataFrame, depth: int) -> DataFrame:
    """Convert payloads of n-grams (``key``) and their ``count`` to payloads with the log10 probability as ``value``.

    N-grams that are only needed for scoring must be included with a count of zero.
    """

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            for _, _, levels in _iter_bit_decisions(unpack(payload), depth):
                yield pa.record_batch(
                    list(levels[-1].parent_sums()),
                    ["node", "zeros", "ones", "children"],
                )

    partial_sums_df = counts_df.mapInArrow(
        aggregate_shards, "node long, zeros double, ones double, children double"
    )
    totals = (
        partial_sums_df.groupBy("node")
        .agg(*map(F.sum, partial_sums_df.columns[1:]))
        .toArrow()
        .sort_by("node")
    )
    level_one = Level.of(*(column.to_numpy() for column in totals))
    broadcast = counts_df.sparkSession.sparkContext.broadcast(
        [tuple(level_one), tuple(Level.of(*level_one.parent_sums()))]
    )

    def score_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_levels = [Level(*level) for level in broadcast.value]
        for shard_id, payload in (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["parcel"])
        ):
            shard = unpack(payload)
            log_probs = np.zeros(len(shard))
            for bits, path, levels in _iter_bit_decisions(shard, depth):
                probability = 0.5
                for nodes, level in zip(path, levels + top_levels):
                    probability = level.predict(nodes, bits, probability)
                log_probs += np.log10(probability)
            yield build_payloads(
                0,
                [
                    (
                        shard_id,
                        pa.table(
                            {"key": shard["key"], "value": log_probs.astype(np.float32)}
                        ),
                    )
                ],
            )

    return counts_df.mapInArrow(score_shards, PAYLOAD_SCHEMA)
