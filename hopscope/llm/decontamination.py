"""Detect and remove benchmark contamination in training text.

Each task splits its documents into shards, builds a word-level FM-index per shard, and runs a backward search for
every benchmark window. The corpus is read once and never shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute, parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, octet_length, struct, when

from hopscope.llm.batches import (
    CHUNK_BYTES,
    chunks,
    map_texts,
    cache_per_worker,
    concat_ranges,
    split_words,
    get_utf8_texts,
)
from hopscope.llm.fm_index import FMIndex
from hopscope.plans.lineage import fresh_path, write_table
from hopscope.sources.storage import arrow_path, qualify_path

# Words consist of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
WINDOW_WORDS = 10
BROADCAST_BYTES = 32 * 2**20
END_OF_DOCUMENT, FIRST_WORD = 1, 2
CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<first_word: long, n_words: long, start_byte: long, end_byte: long>>"
)


class WindowBlock(NamedTuple):
    """A block of benchmark items. Window ``i`` is ``words[ends[i] - lengths[i]:ends[i]]``, from item ``items[i]``."""

    item_ids: list[str]
    words: pa.DictionaryArray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


class Span(NamedTuple):
    """A contiguous run of matched words, with zero-based word and UTF-8 byte offsets into the document."""

    first_word: int
    n_words: int
    start_byte: int
    end_byte: int


class ShardMatches(NamedTuple):
    """Search results for a shard, with one entry per document."""

    n_words: np.ndarray
    n_hit: list[int]
    item_ids: list[list[str]]
    spans: list[list[Span]]


def _iter_window_blocks(
    item_batches: Iterable[pa.RecordBatch], window_words: int
) -> Iterator[WindowBlock]:
    for block in chunks(item_batches):
        words = split_words(get_utf8_texts(block), SEPARATORS)
        word_counts = np.diff(words.borders)
        lengths = np.minimum(word_counts, window_words)
        window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        item_indices = np.repeat(np.arange(len(block), dtype=np.int32), window_counts)
        ends = concat_ranges(words.borders[:-1] + lengths, window_counts).astype(
            np.int32
        )
        item_ids = block["item_id"].to_pylist()
        yield WindowBlock(
            item_ids,
            words.values.dictionary_encode(),
            ends,
            lengths.astype(np.int32)[item_indices],
            item_indices,
        )


def _distribute_windows(
    benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> Callable[[], Iterable[WindowBlock]]:
    """Return a window getter for tasks. Small benchmarks are broadcast; large ones are streamed from Parquet."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).fillna("")
    size_bytes = (
        items_df.agg(F.sum(octet_length("item_id") + octet_length("text") + 8)).first()[
            0
        ]
        or 0
    )
    if size_bytes <= broadcast_bytes:
        return cache_per_worker(
            spark,
            lambda table: [*_iter_window_blocks(table.to_batches(), window_words)],
            items_df.toArrow(),
        )
    path = fresh_path(spark, "benchmark")
    file_names = [
        file.rpartition("/")[2] for file in write_table(items_df, path).inputFiles()
    ]
    uri = qualify_path(spark, path)

    def read_item_batches() -> Iterator[pa.RecordBatch]:
        filesystem, directory = arrow_path(uri)
        for file_name in file_names:
            with parquet.ParquetFile(
                f"{directory}/{file_name}", filesystem=filesystem
            ) as file:
                yield from file.iter_batches(1_024, use_threads=False)

    return lambda: _iter_window_blocks(read_item_batches(), window_words)


def _find_occurrences(
    index: FMIndex, vocabulary: pa.Array, block: WindowBlock
) -> Iterator[tuple[np.ndarray, int, set[str]]]:
    """Yield the positions, length and benchmark item ids of each distinct window found in the shard."""
    symbols = (
        compute.index_in(block.words.dictionary, vocabulary)
        .fill_null(-FIRST_WORD)
        .to_numpy()
        + FIRST_WORD
    )
    first_rows, counts = index.search(
        symbols[block.words.indices.to_numpy()], block.ends, block.lengths
    )
    item_ids_by_match = defaultdict(set)
    for *match_key, item_index in np.stack(
        [first_rows, counts, block.lengths, block.items], axis=1
    )[counts > 0].tolist():
        item_ids_by_match[tuple(match_key)].add(block.item_ids[item_index])
    if item_ids_by_match:
        first_rows, counts, lengths = np.array(list(item_ids_by_match)).T
        positions = np.split(
            index.locate(concat_ranges(first_rows, counts)), np.cumsum(counts)[:-1]
        )
        yield from zip(positions, lengths, item_ids_by_match.values())


def _search_shard(texts: list[bytes], blocks: Iterable[WindowBlock]) -> ShardMatches:
    words = split_words(texts, SEPARATORS)
    encoded = words.values.dictionary_encode()
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + FIRST_WORD, words.borders[1:], END_OF_DOCUMENT
        )
    )
    doc_starts = words.borders + np.arange(len(texts) + 1)

    coverage_deltas = np.zeros(doc_starts[-1], np.int32)
    item_ids = [set() for _ in texts]
    for block in blocks:
        for positions, length, matched_ids in _find_occurrences(
            index, encoded.dictionary, block
        ):
            coverage_deltas[positions] += 1
            coverage_deltas[positions + length] -= 1
            for doc_index in set(
                doc_starts.searchsorted(positions, side="right").tolist()
            ):
                item_ids[doc_index - 1] |= matched_ids

    spans = [[] for _ in texts]
    for start, end in np.flatnonzero(
        np.diff(np.cumsum(coverage_deltas) > 0, prepend=False)
    ).reshape(-1, 2):
        doc_index = doc_starts.searchsorted(start, side="right") - 1
        start_byte = words.starts[start - doc_index]
        end_byte = words.ends[end - doc_index - 1]
        text_offset = words.origins[doc_index]
        first_word = start - doc_starts[doc_index]
        spans[doc_index].append(
            Span(
                first_word,
                end - start,
                start_byte - text_offset,
                end_byte - text_offset,
            )
        )
    n_hit = [sum(span.n_words for span in doc_spans) for doc_spans in spans]
    return ShardMatches(np.diff(words.borders), n_hit, [*map(sorted, item_ids)], spans)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = CHUNK_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words from a ``benchmark`` item (``item_id``, ``text``).

    Matching ignores ASCII case and ASCII punctuation. Shorter items form a single window, and items without words
    form none. For each row, returns ``doc_id``, ``n_words``, ``n_hit`` (matched word count), the distinct matched
    ``item_ids`` sorted as strings, and the ``spans`` to remove, with overlapping and adjacent spans merged.

    A null text or ``item_id`` is treated as empty. A text is never split across shards. Rows are searched
    independently, so null and duplicate ids pass through. ``shard_bytes`` and ``broadcast_bytes`` do not affect the
    result. Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    get_windows = _distribute_windows(benchmark, window_words, broadcast_bytes)
    texts_df = docs.select("doc_id", "text")
    return map_texts(
        texts_df,
        lambda texts: _search_shard(texts, get_windows()),
        CONTAMINATION_SCHEMA,
        shard_bytes,
    )


def _remove_spans(text: bytes, spans: list[Span]) -> bytes:
    removed_ranges = [
        (0, 0),
        *((span.start_byte, span.end_byte) for span in spans),
        (len(text), len(text)),
    ]
    return b"".join(
        text[start:end] for (_, start), (end, _) in pairwise(removed_ranges)
    )


def _decontaminate_shard(
    texts: list[bytes], get_windows: Callable[[], Iterable[WindowBlock]]
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the decontaminated texts, a mask of the modified ones, and their remaining word counts."""
    was_modified = np.zeros(len(texts), bool)
    word_counts = np.zeros(len(texts), np.int64)
    pending_indices = list(range(len(texts)))
    while pending_indices:
        matches = _search_shard([texts[i] for i in pending_indices], get_windows())
        word_counts[pending_indices] = matches.n_words
        spans_by_doc = {
            i: spans for i, spans in zip(pending_indices, matches.spans) if spans
        }
        for i, spans in spans_by_doc.items():
            texts[i], was_modified[i] = _remove_spans(texts[i], spans), True
        pending_indices = list(spans_by_doc)
    return pa.array(texts, pa.binary()).view(pa.string()), was_modified, word_counts


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Remove the spans detected by :func:`find_contamination` from ``docs``, preserving all columns.

    Removing a span can create a new match from the words on either side, so modified texts are searched again until
    clean. A modified row is dropped if no words remain; otherwise ``length_column``, if given, is set to its new
    length in code points. All other rows are unchanged, including duplicates and those with null or empty text.
    """
    get_windows = _distribute_windows(benchmark, window_words, BROADCAST_BYTES)
    texts_df = docs.select(
        struct("*").dropFields("text").alias("rest"),
        isnull("text").alias("was_null"),
        "text",
    )
    added_ddl = "text string, was_cut boolean, words_left long"
    cleaned_df = map_texts(
        texts_df, lambda texts: _decontaminate_shard(texts, get_windows), added_ddl
    ).filter("NOT was_cut OR words_left > 0")
    columns = {name: col("rest")[name] for name in docs.columns} | {
        "text": when(~col("was_null"), col("text"))
    }
    if length_column in columns:
        columns[length_column] = when(col("was_cut"), F.length("text")).otherwise(
            columns[length_column]
        )
    return cleaned_df.select(*(column.alias(name) for name, column in columns.items()))
