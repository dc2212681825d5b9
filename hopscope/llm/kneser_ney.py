"""A sharded word n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

An n-gram is encoded as its context word ids, nearest first, followed by the target word id. The nearest context word
is the shard key. Every backoff n-gram down to the bigram shares that word, so a single join covers all orders.
Only the vocabulary and its unigram probabilities are broadcast, and their size is bounded by the training text.
"""

from collections.abc import Iterator
from math import ceil, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from hopscope.llm.batches import chunks, map_batches, split_words, get_utf8_texts
from hopscope.llm.documents import ROW_KEY, select_keyed_texts
from hopscope.llm.parcels import (
    PAYLOAD_SCHEMA,
    RequestHandler,
    join_shards,
    plan_salts,
    merge_counts,
    build_payloads,
    group_positions_by_shard,
    build_count_payloads,
    unpack,
)
from hopscope.plans.lineage import scratch_table

START, END, UNKNOWN, FIRST_WORD = range(4)
# Discounts for counts of 1, 2 and 3+, used when the text is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
TOKENS_PER_SHARD = 500_000
MAX_SHARDS = 4_096
TEXT_BYTES_PER_SALT = 24 * 2**20
# Fixed-point unit for log probabilities. Summing integers keeps totals independent of task completion order.
LOG_UNIT = 2.0**-24


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words)
    ).view(np.int64)


class NgramEncoder(NamedTuple):
    """Encodes texts as n-grams. ``vocabulary`` holds the hashes of the known words, most frequent first.

    N-grams are stored as *keys*: a matrix with one column per n-gram, with ids bit-packed into as few rows as possible.
    """

    vocabulary: np.ndarray
    order: int
    shards: int
    stutters_unknown: bool

    @property
    def id_bits(self) -> int:
        """The bit width of the largest word id."""
        return (len(self.vocabulary) + FIRST_WORD - 1).bit_length()

    def _places(self) -> list[tuple[int, int]]:
        """Return the key matrix row and bit shift for each id in an n-gram."""
        ids_per_row = min(63 // self.id_bits, self.order)
        slots = (divmod(position, ids_per_row) for position in range(self.order))
        return [(row, (ids_per_row - 1 - slot) * self.id_bits) for row, slot in slots]

    def keys(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram key for every word and end-of-text token, and the number of n-grams per text."""
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        padding = [START] * (self.order - 1)
        separators = np.repeat(words.borders[1:], self.order), np.tile(
            [END, *padding], len(texts)
        )
        codes = np.concatenate(
            (padding, np.insert(encoded.indices.to_numpy() + FIRST_WORD, *separators))
        )
        if self.stutters_unknown:
            codes[2:][
                (codes[2:] == codes[1:-1])
                & (codes[2:] == codes[:-2])
                & (codes[2:] != START)
            ] = UNKNOWN
        ranks = compute.index_in(
            _hash_words(encoded.dictionary), pa.array(self.vocabulary)
        )
        word_ids = ranks.fill_null(UNKNOWN - FIRST_WORD).to_numpy() + FIRST_WORD
        ids = np.concatenate(([START, END, UNKNOWN], word_ids))[codes]
        layout = self._places()
        keys = np.zeros((layout[-1][0] + 1, len(ids) - len(padding)), np.int64)
        for distance, (row, shift) in zip((*range(1, self.order), 0), layout):
            keys[row] |= ids[len(padding) - distance : len(ids) - distance] << shift
        return (
            keys.compress(ids[len(padding) :] != START, axis=1),
            np.diff(words.borders) + 1,
        )

    def ids_of(self, keys: np.ndarray) -> list[np.ndarray]:
        """Unpack keys into one id array per position: context words, nearest first, then the target word."""
        return [
            keys[row] >> shift & (1 << self.id_bits) - 1
            for row, shift in self._places()
        ]

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        return (keys[0] >> self._places()[0][1]) % self.shards


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    return np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])


def _keys_to_column(keys: np.ndarray) -> pa.Array:
    """Convert keys to an Arrow array: integers for a single-row matrix, fixed-width binary otherwise."""
    if len(keys) == 1:
        return pa.array(keys[0])
    buffer = pa.py_buffer(keys.T.astype(">i8").tobytes())
    return pa.Array.from_buffers(
        pa.binary(8 * len(keys)), keys.shape[1], [None, buffer]
    )


def _column_to_keys(column: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_integer(column.type):
        return column.to_numpy()[None]
    return np.frombuffer(b"".join(column.to_pylist()), ">i8").reshape(len(column), -1).T


def _count_ngrams(keys: np.ndarray, encoder: NgramEncoder) -> pa.RecordBatch:
    keys = keys.take(_argsort_keys(keys), axis=1)
    offsets = np.flatnonzero(np.diff(keys, prepend=-1, append=-1).any(axis=0))
    distinct = keys.take(offsets[:-1], axis=1)
    return build_count_payloads(
        0,
        pa.table({"key": _keys_to_column(distinct), "count": np.diff(offsets)}),
        encoder.shard_of(distinct),
    )


def _pack_pairs(nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return nodes << 32 | ids


def _index_of(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in sorted ``keys``, or -1 if it is missing."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


class ContextTrie:
    """A trie of one shard's contexts, with node ids assigned per depth. Each n-gram is a (context node, word) pair.

    ``levels`` holds the sorted pairs and their counts for each order, from unigrams up. Lower orders use continuation
    counts (the number of distinct preceding words), except that n-grams at the start of a text keep their raw counts.
    """

    def __init__(self, shard: pa.Table, encoder: NgramEncoder) -> None:
        *context, words = encoder.ids_of(_column_to_keys(shard["key"]))
        self._branches, nodes = [], [np.zeros_like(words)]
        for ids in context:
            branches, children = np.unique(
                _pack_pairs(nodes[-1], ids), return_inverse=True
            )
            self._branches.append(branches)
            nodes.append(children)
        self.levels = []
        rows = np.arange(len(words))
        counts = shard["count"].to_numpy()
        for length in reversed(range(encoder.order)):
            pairs = _pack_pairs(nodes[length][rows], words[rows])
            ngrams, first_idx, inverse = np.unique(
                pairs, return_index=True, return_inverse=True
            )
            use_raw_count = length == len(context) or (length > 0) & (
                context[length - 1][rows] == START
            )
            rows = rows[first_idx]
            counts = np.bincount(inverse, np.where(use_raw_count, counts, 1)).astype(
                np.int64
            )
            self.levels.insert(0, (ngrams, counts))

    def nodes_of(self, context: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the node ids for each context length, shortest first, with -1 for unseen contexts."""
        nodes = np.zeros_like(context[0])
        for branches, ids in zip(self._branches, context):
            nodes = _index_of(branches, _pack_pairs(nodes, ids))
            yield nodes


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the numbers of n-grams seen 1, 2, 3 and 4 times."""
    freqs, counts = count_of_counts, np.arange(1, 4)
    if freqs.all():
        estimates = (
            counts
            - (counts + 1)
            * freqs[0]
            / (freqs[0] + 2 * freqs[1])
            * freqs[1:]
            / freqs[:-1]
        )
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


class OrderWeights:
    """Discounted n-gram probabilities and context backoff weights for one order of one shard."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray
    ) -> None:
        self._grams, nodes = ngrams, ngrams >> 32
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.bincount(nodes, counts)
        # The trailing entries are the defaults for unseen n-grams and contexts (index -1).
        self._shares = np.append((counts - ngram_discounts) / totals[nodes], 0.0)
        self._leftovers = np.append(np.bincount(nodes, ngram_discounts) / totals, 1.0)

    def interpolated(
        self, nodes: np.ndarray, words: np.ndarray, lower_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(word | context), interpolated with ``lower_probs`` from the next lower order."""
        return (
            self._shares[_index_of(self._grams, _pack_pairs(nodes, words))]
            + self._leftovers[nodes] * lower_probs
        )


class NgramModel(NamedTuple):
    """A trained model. ``counts`` holds one payload per shard; ``traffic`` is each shard's fraction of training tokens.

    ``discounts`` is listed by order, from bigrams up. The unknown token represents ``unknown_words`` distinct words.
    """

    coding: NgramEncoder
    counts: DataFrame
    traffic: dict[int, float]
    unigrams: np.ndarray
    discounts: list[np.ndarray]
    unknown_words: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words, counts = (
            split_words(get_utf8_texts(chunk)).values.value_counts().flatten()
        )
        yield pa.record_batch({"word": _hash_words(words), "count": counts})


def train(
    texts: DataFrame,
    order: int = 3,
    mask_repeats: bool = False,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> NgramModel:
    """Train on the ``text`` column. Callers must limit the input size, as the vocabulary is collected to the driver.

    A-Z is lowercased and words are split on ASCII whitespace. The vocabulary is every word seen at least twice; other
    words share the probability of the unknown token. With ``mask_repeats``, a word equal to both preceding words is
    also treated as unknown, in training and scoring, so that repeating a common word does not score as likely text.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    texts = texts.select("text")
    partial_counts = map_batches(texts, _count_words, "word long, count long")
    word_counts = scratch_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_distinct_words, n_tokens = word_counts.agg(
        count("*"), coalesce(F.sum("count"), lit(1))
    ).first()
    vocabulary = (
        word_counts.filter("count > 1")
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    n_shards = min(ceil(n_tokens / tokens_per_shard), MAX_SHARDS)
    encoder = NgramEncoder(vocabulary["word"].to_numpy(), order, n_shards, mask_repeats)
    broadcast_encoder = texts.sparkSession.sparkContext.broadcast(tuple(encoder))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = NgramEncoder(*broadcast_encoder.value)
        for chunk in chunks(batches):
            yield _count_ngrams(encoder.keys(get_utf8_texts(chunk))[0], encoder)

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield shard token totals (order 0), word continuation counts (order 1) and counts of counts (order 2+)."""
        for shard, payload in (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["parcel"])
        ):
            unigrams, *higher_orders = ContextTrie(
                unpack(payload), NgramEncoder(*broadcast_encoder.value)
            ).levels
            histograms = [
                (np.arange(4), _count_of_counts(counts)) for _, counts in higher_orders
            ]
            for level, (items, amounts) in enumerate(
                [([shard], [higher_orders[-1][1].sum()]), unigrams, *histograms]
            ):
                yield pa.record_batch(
                    {
                        "order": np.full(len(items), level),
                        "item": items,
                        "amount": amounts,
                    }
                )

    counts = scratch_table(
        merge_counts(map_batches(texts, count_partition, PAYLOAD_SCHEMA))
    )
    summary = map_batches(
        counts, summarize_shards, "order long, item long, amount long"
    )
    levels, items, amounts = (
        column.to_numpy()
        for column in summary.groupBy("order", "item").sum("amount").toArrow()
    )

    def get_totals(level: int, size: int) -> np.ndarray:
        return np.bincount(
            items[levels == level], amounts[levels == level], size
        ).astype(np.int64)

    ids = np.arange(len(vocabulary) + FIRST_WORD)
    tokens, continuations, unigrams = (
        get_totals(0, encoder.shards),
        get_totals(1, len(ids)),
        np.full(len(ids), 1 / len(ids)),
    )
    if continuations.any():
        unigram_weights = OrderWeights(
            ids, continuations, _estimate_discounts(_count_of_counts(continuations))
        )
        unigrams = unigram_weights.interpolated(np.zeros_like(ids), ids, unigrams)
    token_fractions = dict(enumerate(tokens / max(tokens.sum(), 1)))
    discounts = [
        _estimate_discounts(get_totals(level, 4)) for level in range(2, order + 1)
    ]
    return NgramModel(
        encoder,
        counts,
        token_fractions,
        unigrams,
        discounts,
        n_distinct_words - len(vocabulary) + 1,
    )


def compute_log_perplexities(
    docs: DataFrame, model: NgramModel, text_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``log_perplexity`` for each distinct row of ``docs``.

    Log perplexity is the negative mean log10 probability of the words and the end-of-text token; a null text has only
    that token. ``text_bytes`` is the approximate total text size and determines the number of salts per shard.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.coding), model.unigrams)
    )
    discounts = model.discounts
    unknown_cost = log10(model.unknown_words)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = NgramEncoder(*broadcast_model.value[0])
        for chunk in chunks(batches):
            yield build_payloads(
                TaskContext.get().partitionId(), _build_shard_requests(chunk, encoder)
            )

    def make_handler(counts: pa.Table | None) -> RequestHandler:
        encoder = NgramEncoder(*broadcast_model.value[0])
        unigrams = broadcast_model.value[1]
        trie = None if counts is None else ContextTrie(counts, encoder)
        order_weights = (
            [
                OrderWeights(*level, discount)
                for level, discount in zip(trie.levels[1:], discounts)
            ]
            if trie
            else []
        )

        def compute_costs(deltas: np.ndarray) -> np.ndarray:
            *context, words = _delta_decode(deltas)
            probabilities = unigrams[words]
            for weights, nodes in zip(
                order_weights, trie.nodes_of(context) if trie else ()
            ):
                probabilities = weights.interpolated(nodes, words, probabilities)
            return (words == UNKNOWN) * unknown_cost - np.log10(probabilities)

        def handle_request(_: int, request: pa.Table) -> pa.RecordBatch:
            doc_ids, text_hashes, deltas, doc_indices = (
                column[0].values for column in request.columns
            )
            deltas = deltas.to_numpy().reshape(-1, len(doc_indices))
            doc_indices = doc_indices.to_numpy()
            is_first = np.append(True, deltas[:, 1:].any(axis=0))
            costs = compute_costs(deltas.compress(is_first, axis=1))
            sums = np.zeros(len(doc_ids), np.int64)
            np.add.at(
                sums,
                doc_indices,
                np.rint(costs / LOG_UNIT).astype(np.int64)[np.cumsum(is_first) - 1],
            )
            return pa.record_batch(
                [doc_ids, text_hashes, sums, np.bincount(doc_indices)],
                [*ROW_KEY, "cost", "tokens"],
            )

        return handle_request

    loads = {shard: fraction * text_bytes for shard, fraction in model.traffic.items()}
    salt_plan = plan_salts(docs.sparkSession, loads, TEXT_BYTES_PER_SALT)
    requests = map_batches(select_keyed_texts(docs), build_requests, PAYLOAD_SCHEMA)
    responses = join_shards(
        model.counts,
        requests,
        salt_plan,
        make_handler,
        "doc_id long, text_hash long, cost long, tokens long",
    )
    return responses.groupBy(*ROW_KEY).agg(
        (F.sum("cost") / F.sum("tokens") * LOG_UNIT).alias("log_perplexity")
    )


def _delta_encode(ids: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Delta-encode sorted n-grams by position, using raw ids once the prefix differs from the previous n-gram's."""
    prefix_matches = True
    for position_ids in ids:
        deltas = np.diff(position_ids, prepend=0)
        yield np.where(prefix_matches, deltas, position_ids)
        prefix_matches &= deltas == 0


def _delta_decode(deltas: np.ndarray) -> Iterator[np.ndarray]:
    prefix_matches = True
    for position_deltas in deltas:
        sums = np.cumsum(position_deltas, dtype=np.int64)
        yield sums - np.maximum.accumulate(
            np.where(prefix_matches, 0, sums - position_deltas)
        )
        prefix_matches &= position_deltas == 0


def _build_shard_requests(
    chunk: pa.RecordBatch, encoder: NgramEncoder
) -> Iterator[tuple[int, pa.Table]]:
    """Yield one row of list columns per shard: document keys, n-grams and the document index of each n-gram.

    The n-grams are sorted and encoded with :func:`_delta_encode`, since small deltas compress well.
    """
    keys, lengths = encoder.keys(get_utf8_texts(chunk))
    order = _argsort_keys(keys)
    keys = keys.take(order, axis=1)
    rows = np.repeat(np.arange(len(chunk), dtype=np.int32), lengths)[order]
    for shard, indices in group_positions_by_shard(encoder.shard_of(keys)):
        is_present = np.bincount(rows[indices], minlength=len(chunk)) > 0
        columns = {name: chunk[name].filter(is_present) for name in ROW_KEY}
        columns["steps"] = np.concatenate(
            [*_delta_encode(encoder.ids_of(keys.take(indices, axis=1)))], dtype=np.int32
        )
        columns["owners"] = (np.cumsum(is_present, dtype=np.int32) - 1)[rows[indices]]
        yield shard, pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(items)], items)
                for name, items in columns.items()
            }
        )
