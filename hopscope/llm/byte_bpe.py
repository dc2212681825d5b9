"""Byte-level BPE that backtracks over Aho-Corasick matches and produces the same ids as rank-ordered merging.

Two tokens are compatible if BPE encodes their concatenated bytes as the same two tokens. A token sequence is a valid
encoding if and only if all adjacent pairs are compatible. Each piece is therefore encoded right to left, longest
match first, backtracking when no match is compatible with the following token. Each suffix has a unique encoding, so
no position is reached twice and the running time is linear in the length of the piece.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hopscope.llm.batches import lengths_to_offsets, map_texts, cache_per_worker
from hopscope.llm.piece_cache import ID_LIST_TYPE, PieceCache

# Standard pre-tokenization pattern for byte-level BPE: English contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points of letters and digits assigned after Unicode 16. The regex package recognizes them but tiktoken does
# not, so they are treated as unassigned during splitting to keep token ids identical to tiktoken's.
NEWER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEWER_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
UNASSIGNED = "\uffff"
PAIR_CACHE_SIZE = 2**18
DECODE_BATCH_SIZE = 256
NO_MERGE = 2**62


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a local file with one Base64-encoded token and its rank per line."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)}


class PreTokenizer:
    """Splits texts into regex matches, using the Unicode 16 definitions of letters and digits."""

    def __init__(self, pattern: str) -> None:
        newer_chars = regex.sub(
            r"\s*(\w+)\s*",
            lambda match: chr(int(match[1], 16)),
            NEWER_LETTERS + NEWER_DIGITS,
        )
        self._pattern = regex.compile(pattern)
        self._newer = regex.compile(f"[{newer_chars}]")

    def split_texts(self, texts: list[bytes]) -> Iterator[list[str]]:
        """Yield the pre-tokenized pieces of each UTF-8 text."""
        column = pa.array(texts, pa.large_binary()).view(pa.large_string())
        for encoded, has_newer in zip(
            texts,
            compute.match_substring_regex(column, self._newer.pattern).to_pylist(),
        ):
            text = encoded.decode(errors="replace")
            if has_newer:
                matches = self._pattern.finditer(self._newer.sub(UNASSIGNED, text))
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text)


def _is_valid_token_pair(
    ranks: Mapping[str, int], spellings: Mapping[int, str], left: int, right: int
) -> bool:
    pair = [spellings[left], spellings[right]]
    get_rank = ranks.get
    parts = list("".join(pair))
    while len(parts) > 1:
        merge_ranks = [
            get_rank(first + second, NO_MERGE)
            for first, second in zip(parts, parts[1:])
        ]
        if (min_rank := min(merge_ranks)) == NO_MERGE:
            break
        merge_index = merge_ranks.index(min_rank)
        parts[merge_index] += parts.pop(merge_index + 1)
    return parts == pair


class BacktrackingEncoder:
    """Encodes pieces using a rank table. Bytes are decoded as Latin-1 because the automaton requires strings."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._spellings = {rank: token for token, rank in self._ranks.items()}
        self._next_shorter = {
            rank: self._longest_ending(token[1:]) for token, rank in self._ranks.items()
        }
        self._matcher = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._matcher.add_word(token, rank)
        self._matcher.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, self._ranks, self._spellings)
        )

    def _longest_ending(self, text: str) -> int | None:
        suffixes = (text[start:] for start in range(len(text)))
        return next(
            (self._ranks[suffix] for suffix in suffixes if suffix in self._ranks), None
        )

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token ids for one match of the split pattern."""
        id_to_token = self._spellings
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        longest_match: dict[int, int] = {}
        for end_index, token_id in self._matcher.iter(piece.decode("latin-1")):
            if end_index not in longest_match:
                longest_match[end_index] = token_id
        stack, end_index = [], len(piece) - 1
        token_id = longest_match.get(end_index)
        while end_index >= 0:
            if token_id is None:
                rejected_id = stack.pop()
                end_index += len(id_to_token[rejected_id])
                token_id = next_shorter[rejected_id]
            elif not stack or is_compatible(token_id, stack[-1]):
                stack.append(token_id)
                end_index -= len(id_to_token[token_id])
                token_id = longest_match.get(end_index)
            else:
                token_id = next_shorter[token_id]
        return stack[::-1]


class TextEncoder:
    """Pre-tokenizes texts and encodes uncached pieces. Has no reference cycles, so it is freed once unreferenced."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        encode_piece = BacktrackingEncoder(ranks).encode_piece
        self._splitter = PreTokenizer(pattern)
        self._cache = PieceCache(
            lambda pieces: pa.array(map(encode_piece, pieces), ID_LIST_TYPE)
        )

    def encode_texts(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text. Requires at least one text."""
        pieces = [
            pa.array(text_pieces, pa.large_string())
            for text_pieces in self._splitter.split_texts(texts)
        ]
        return self._cache.encode(
            pa.concat_arrays(pieces).view(pa.large_binary()),
            lengths_to_offsets([*map(len, pieces)]),
        )


class Decoder:
    """Decodes token ids to bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def decode_texts(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten()
        lengths = id_lists.value_lengths().fill_null(0)
        in_range = compute.and_(
            compute.greater_equal(ids, 0), compute.less(ids, len(self._spellings))
        )
        tokens = self._spellings.take(compute.if_else(in_range, ids, None))
        return compute.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), tokens, mask=id_lists.is_null()
            ),
            b"",
        )


def _get_worker_encoder(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str
) -> Callable[[], TextEncoder]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return cache_per_worker(docs.sparkSession, TextEncoder, dict(ranks), pattern)


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, encoding each match of ``pattern`` separately.

    No special tokens are used. Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD.
    Rows are encoded independently without a shuffle, so null and duplicate document ids pass through.
    Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    get_encoder = _get_worker_encoder(docs, ranks, pattern)
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [get_encoder().encode_texts(texts)],
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes, which are null if any token id is null or unknown."""
    get_decoder = cache_per_worker(encoded_df.sparkSession, Decoder, dict(ranks))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_SIZE):
                chunk = batch.slice(start, DECODE_BATCH_SIZE)
                yield chunk.append_column(
                    "decoded", get_decoder().decode_texts(chunk["ids"])
                )

    ids_df = encoded_df.select("doc_id", "ids")
    return ids_df.mapInArrow(
        decode_batches, ids_df.withColumn("decoded", lit(None).cast("binary")).schema
    )


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one step, avoiding a JVM round trip for the token ids."""
    get_encoder = _get_worker_encoder(docs, ranks, pattern)
    get_decoder = cache_per_worker(docs.sparkSession, Decoder, dict(ranks))

    def encode_and_decode_texts(
        texts: list[bytes],
    ) -> tuple[pa.ListArray, pa.BinaryArray]:
        ids = get_encoder().encode_texts(texts)
        return ids, get_decoder().decode_texts(ids)

    return map_texts(
        docs.select("doc_id", "text"),
        encode_and_decode_texts,
        "ids array<int>, decoded binary",
    )
