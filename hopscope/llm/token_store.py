"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory containing:

- ``payload/<shard>.bin``: raw little-endian unsigned token ids, concatenated in ascending ``doc_id`` order;
- ``index/<part>.npz``: a minimal perfect hash over one partition of the keys. Each slot holds the key's
  fingerprint and the shard, offset and length of its documents;
- ``catalog`` and ``shards``: Parquet tables of the documents and of each shard's global start offset;
- ``layout``: the token id dtype and the number of index partitions. It is written last as the completion marker.

A key's fingerprint is its XXH64 hash, which is collision-free for 64-bit keys, so lookups have no false positives.
"""

import io
from collections.abc import Callable, Iterator
from itertools import compress, groupby
from math import ceil
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, pmod, xxhash64
from tokenizers import Tokenizer

from hopscope.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    chunks,
    cache_per_worker,
    concat_ranges,
    split_words,
    get_utf8_texts,
)
from hopscope.llm.bit_vector import BitVector
from hopscope.llm.documents import select_keyed_texts
from hopscope.llm.perfect_hash import PerfectHash
from hopscope.llm.piece_cache import ID_LIST_TYPE, PieceCache
from hopscope.llm.word_pieces import cut_words, build_split_table
from hopscope.plans.crowding import broadcast_if_small
from hopscope.plans.lineage import write_table
from hopscope.sources.storage import (
    arrow_path,
    exists,
    make_folder,
    write_file_atomically,
    qualify_path,
)

KEYS_PER_INDEX_PART = 100_000
WORD_BATCH_SIZE = 512
FINGERPRINT_SEED = 42
CATALOG_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
SHARDS_SCHEMA = "shard int, first_position long"
LAYOUT_SCHEMA = "id_type string, index_parts int"
INDEX_ENTRY_DTYPE = np.dtype([("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")])

TextEncoder = Callable[[list[bytes]], pa.ListArray]


def _build_text_encoder(definition: str, by_word: bool) -> TextEncoder:
    split_table = build_split_table(definition) if by_word else None
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: list[bytes]) -> pa.ListArray:
        encodings = (
            tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
            for text in texts
        )
        return pa.array((encoding.ids for encoding in encodings), ID_LIST_TYPE)

    def encode_words(words: list[bytes]) -> pa.ListArray:
        encoded_batches = []
        for start in range(0, len(words), WORD_BATCH_SIZE):
            batch = [
                word.decode(errors="replace")
                for word in words[start : start + WORD_BATCH_SIZE]
            ]
            encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = lengths_to_offsets([len(word) + 1 for word in batch])
            offsets = np.searchsorted(
                [start for start, _ in encoding.offsets], word_starts
            )
            encoded_batches.append(
                pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))
            )
        return pa.concat_arrays(encoded_batches)

    def encode_pieces(pieces: list[bytes]) -> pa.ListArray:
        # Normalisation and pre-tokenization cost twice as much as the model, and only lowercase ASCII-letter pieces.
        is_alpha = np.fromiter(map(bytes.isalpha, pieces), bool)
        tokenize = tokenizer.model.tokenize
        tokenized = (
            tokenize(piece.decode().lower()) for piece in compress(pieces, is_alpha)
        )
        ids = pa.array(
            ([token.id for token in tokens] for tokens in tokenized), ID_LIST_TYPE
        )
        if is_alpha.all():
            return ids
        indices = (
            np.where(is_alpha, np.cumsum(is_alpha), len(ids) + np.cumsum(~is_alpha)) - 1
        )
        return pa.concat_arrays(
            [ids, encode_words([*compress(pieces, ~is_alpha)])]
        ).take(indices)

    def encode_by_word(texts: list[bytes]) -> pa.ListArray:
        words = split_words(texts, lower=False)
        pieces, offsets = (
            (words.values, words.borders)
            if split_table is None
            else cut_words(words, split_table)
        )
        return cache.encode(pieces, offsets)

    cache = PieceCache(encode_words if split_table is None else encode_pieces)
    return encode_by_word if by_word else encode_full_texts


class IndexPart:
    """One index partition, with entries ordered by their slot in a perfect hash of the key fingerprints."""

    def __init__(self, content: bytes) -> None:
        arrays = np.load(io.BytesIO(content))
        self._hash = PerfectHash(arrays["level_sizes"], BitVector(arrays["bits"]))
        self._fingerprints = arrays["fingerprints"]
        self._borders = arrays["borders"]
        self._entries = arrays["entries"]

    @staticmethod
    def content(catalog: pa.Table) -> bytes:
        """Serialize an index partition from a non-empty catalog table with a ``fingerprint`` column."""
        fingerprints = catalog["fingerprint"].to_numpy()
        perfect_hash = PerfectHash.of(fingerprints)
        slots = perfect_hash.slots(fingerprints)
        entries = np.rec.fromarrays(
            [catalog[name].to_numpy() for name in INDEX_ENTRY_DTYPE.names],
            INDEX_ENTRY_DTYPE,
        )
        order = np.lexsort((entries.offset, entries.shard, slots))
        slot_offsets = lengths_to_offsets(np.bincount(slots))
        buffer = io.BytesIO()
        np.savez(
            buffer,
            level_sizes=perfect_hash.level_sizes,
            bits=perfect_hash.bits.words,
            fingerprints=fingerprints[order[slot_offsets[:-1]]],
            borders=slot_offsets,
            entries=entries[order],
        )
        return buffer.getvalue()

    def look_up(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all entries matching ``fingerprints`` and, for each entry, the index of the fingerprint it matched."""
        slots = self._hash.slots(fingerprints)
        matches = np.flatnonzero(
            (slots >= 0) & (self._fingerprints[slots] == fingerprints)
        )
        starts = self._borders[slots[matches]]
        counts = self._borders[slots[matches] + 1] - starts
        return self._entries[concat_ranges(starts, counts)], np.repeat(matches, counts)


class StoreFiles:
    """Reader for a store's binary files. It needs no SparkSession, so tasks and training loops can use it."""

    def __init__(self, uri: str, id_type: str, index_parts: int) -> None:
        self.uri = uri
        self.id_type = np.dtype(id_type)
        self.index_parts = index_parts
        self._loaded: dict[int, IndexPart | None] = {}

    def index_part(self, part: int) -> IndexPart | None:
        """Load an index partition, or return None if it has no keys."""
        filesystem, path = arrow_path(f"{self.uri}/index/{part:06d}.npz")
        if not filesystem.get_file_info(path).is_file:
            return None
        with filesystem.open_input_file(path) as file:
            return IndexPart(file.read())

    def open_shard(self, shard: int) -> pa.NativeFile:
        """Open a shard's payload file for :meth:`read`."""
        filesystem, path = arrow_path(f"{self.uri}/payload/{shard:06d}.bin")
        return filesystem.open_input_file(path)

    def read(self, shard: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        """Read ``n_tokens`` ids from an open shard, starting at token ``offset``."""
        item_size = self.id_type.itemsize
        return np.frombuffer(
            shard.read_at(n_tokens * item_size, offset * item_size),
            self.id_type,
            n_tokens,
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first matching document, or None. Index partitions are cached on first use."""
        fingerprint = np.array(
            [
                xxhash.xxh64_intdigest(
                    np.array(doc_id, "<i8").tobytes(), FINGERPRINT_SEED
                )
            ],
            np.uint64,
        )
        fingerprint = fingerprint.view(np.int64)
        part = int(fingerprint[0]) % self.index_parts
        if part not in self._loaded:
            self._loaded[part] = self.index_part(part)
        entries = (
            self._loaded[part].look_up(fingerprint)[0].tolist()
            if self._loaded[part]
            else []
        )
        if not entries:
            return None
        shard, offset, n_tokens = entries[0]
        with self.open_shard(shard) as file:
            return self.read(file, offset, n_tokens)


class TokenStore:
    """Spark reader for a fully written token store."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.files = StoreFiles(
            qualify_path(spark, folder),
            *spark.read.schema(LAYOUT_SCHEMA).json(f"{folder}/layout").first(),
        )

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return (
            self._spark.read.schema(CATALOG_SCHEMA)
            .parquet(f"{self._folder}/catalog")
            .select("doc_id")
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up the ``doc_id`` values of ``keys`` in the index and return each matching document once.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, encoded as little-endian
        unsigned 32-bit integers regardless of the store's dtype. Null is matched like any other key.
        """
        files = self.files

        def look_up_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_part = index = None
            for batch in batches:
                for part, start, count in zip(
                    *np.unique(batch["part"], return_index=True, return_counts=True)
                ):
                    if part != current_part:
                        current_part, index = part, files.index_part(part)
                    if index:
                        entries, key_indices = index.look_up(
                            batch["fingerprint"].slice(start, count).to_numpy()
                        )
                        columns = {
                            name: np.ascontiguousarray(entries[name])
                            for name in INDEX_ENTRY_DTYPE.names
                        }
                        yield pa.record_batch(
                            {
                                "doc_id": batch["doc_id"].take(start + key_indices),
                                **columns,
                            }
                        )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards, offsets, lengths = (
                    batch[name].to_pylist() for name in INDEX_ENTRY_DTYPE.names
                )
                chunk_ids = (4 * np.cumsum(lengths) // CHUNK_BYTES).tolist()
                rows_read = 0
                for (shard, _), entries in groupby(
                    zip(shards, chunk_ids, offsets, lengths), itemgetter(0, 1)
                ):
                    with files.open_shard(shard) as file:
                        ids = [
                            files.read(file, *entry[2:]).astype("<u4").tobytes()
                            for entry in entries
                        ]
                    yield batch.slice(rows_read, len(ids)).append_column(
                        "ids", pa.array(ids, pa.binary())
                    )
                    rows_read += len(ids)

        shards_df = self._spark.read.schema(SHARDS_SCHEMA).parquet(
            f"{self._folder}/shards"
        )
        # Rows are tiny but each triggers a file read, so the partition count must not be based on their size.
        shard_count = shards_df.count()
        return (
            _with_index_part(
                keys.select(col("doc_id").cast("long")).distinct(), files.index_parts
            )
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(look_up_entries, CATALOG_SCHEMA)
            .repartition(
                max(shard_count, 1), "shard", expr(f"offset DIV {CHUNK_BYTES // 4}")
            )
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(read_tokens, f"{CATALOG_SCHEMA}, ids binary")
            .join(broadcast_if_small(shards_df, shard_count), "shard")
            .select(
                "doc_id",
                (col("first_position") + col("offset")).alias("start"),
                "n_tokens",
                "ids",
            )
        )


def _with_index_part(keys: DataFrame, index_parts: int) -> DataFrame:
    fingerprint = xxhash64("doc_id")
    return keys.withColumns(
        {"fingerprint": fingerprint, "part": pmod(fingerprint, lit(index_parts))}
    )


def _write_token_shards(
    docs: DataFrame,
    uri: str,
    get_encoder: Callable[[], TextEncoder],
    eos_id: int,
    id_type: str,
) -> DataFrame:
    """Stream each key range into a shard. Returns a lazy catalog; the shards are written when it is evaluated."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        keys = []
        lengths = []

        def encode_chunks() -> Iterator[bytes]:
            for chunk in chunks(batches):
                ids = get_encoder()(get_utf8_texts(chunk))
                keys.append(chunk["doc_id"])
                lengths.append(ids.value_lengths().to_numpy() + 1)
                yield np.insert(
                    ids.values.to_numpy().astype(id_type),
                    ids.offsets.to_numpy()[1:],
                    eos_id,
                ).tobytes()

        write_file_atomically(
            *arrow_path(f"{uri}/payload"), f"{shard:06d}.bin", encode_chunks()
        )
        if keys:
            offsets = lengths_to_offsets(np.concatenate(lengths))
            shards = np.full(len(offsets) - 1, shard, np.int32)
            entries = shards, offsets[:-1], np.diff(offsets)
            yield pa.record_batch(
                [pa.concat_arrays(keys), *entries], ["doc_id", *INDEX_ENTRY_DTYPE.names]
            )

    sort_keys = [asc_nulls_last("doc_id"), col("text_hash")]
    return (
        select_keyed_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, CATALOG_SCHEMA)
    )


def _write_index(catalog: DataFrame, uri: str, index_parts: int) -> None:
    def write_index_part(rows: pa.Table) -> pa.Table:
        write_file_atomically(
            *arrow_path(f"{uri}/index"),
            f"{rows['part'][0].as_py():06d}.npz",
            [IndexPart.content(rows)],
        )
        return rows.select(["part"]).slice(0, 1)

    parts = _with_index_part(catalog, index_parts).groupBy("part")
    parts.applyInArrow(write_index_part, "part long").write.save(
        format="noop", mode="append"
    )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
) -> TokenStore:
    """Tokenize each text with a local ``tokenizers`` file, append ``eos_id``, and write the ids to ``folder``.

    The folder must not exist yet and must be accessible from every executor. No special tokens are added and nothing
    is truncated. ``by_word`` encodes each distinct word once, which is several times faster but produces the same ids
    only for tokenizers that drop whitespace. If the tokenizer is known to split on punctuation and digits, words are
    pre-split there. A special token that appears literally in a text, such as ``<|endoftext|>``, is encoded as that
    token's id, following the library default.

    Null or empty text is stored as just ``eos_id``. Every row is stored: null ids sort last, and rows with the same
    id are ordered by text hash. Each task writes its file atomically and deterministically, so task failures and
    duplicate attempts are safe.
    Extra columns are ignored regardless of name, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if exists(spark, folder):
        raise FileExistsError(f"a token store needs a new folder: {folder}")
    id_type = (
        "<u2"
        if max(eos_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else "<u4"
    )
    for name in ("payload", "index"):
        make_folder(spark, f"{folder}/{name}")
    uri = qualify_path(spark, folder)
    get_encoder = cache_per_worker(spark, _build_text_encoder, definition, by_word)
    catalog_df = write_table(
        _write_token_shards(docs, uri, get_encoder, eos_id, id_type),
        f"{folder}/catalog",
    )

    shard_sizes_df = catalog_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    first_position = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards_df = write_table(
        shard_sizes_df.withColumn("first_position", first_position), f"{folder}/shards"
    )
    index_parts = max(
        ceil(catalog_df.count() / KEYS_PER_INDEX_PART), shards_df.count(), 1
    )
    _write_index(catalog_df, uri, index_parts)
    layout = [lit(id_type).alias("id_type"), lit(index_parts).alias("index_parts")]
    spark.range(1, numPartitions=1).select(*layout).write.json(f"{folder}/layout")
    return TokenStore(spark, folder)
