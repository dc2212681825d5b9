import string
import zlib
from functools import cache
from itertools import accumulate, product
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from hopscope.llm import queries, token_store
from hopscope.llm.perfect_hash import PerfectHash
from hopscope.llm.tables import resolve_tokenizer_path
from hopscope.llm.token_store import TokenStore, write_token_store
from tests.llm.support import documents, make_edge_case_rows, has_same_rows, table
from tests.support.tables import read_stored_rows

# Synthetic fragments that merge or change when adjacent, plus two that are deliberately invalid UTF-8.
TEXT_FRAGMENTS = [
    *map(
        str.encode,
        "a Z J I the ' 's 'LL re 1 23 . , < = | > _ <|endoftext|> <|ENDOFTEXT|> startoftext".split(),
    ),
    *map(
        str.encode, " \n\0\x1c\x7f\x85\xa0\u3000\u0301\u0307\u030c\u0338\u212aéİΣ²…中😀"
    ),
    b"\xc3",
    b"\xff",
]


def reference_token_ids(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def load_word_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE))


@cache
def word_and_whole_encoders():
    return [
        token_store._build_text_encoder(load_word_tokenizer().to_str(), by_word)
        for by_word in (True, False)
    ]


@settings(deadline=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_hash_is_minimal_and_perfect(keys):
    keys = np.array(list(keys), np.int64)
    assert sorted(PerfectHash.of(np.tile(keys, 2)).slots(keys)) == list(
        range(len(keys))
    )


def test_hash_uses_few_bits_per_key():
    assert PerfectHash.of(np.arange(100_000)).bits.words.nbytes * 8 < 3.5 * 100_000


@pytest.mark.parametrize(
    "name, by_word, end_id, id_type",
    [
        (queries.WORD_TOKENIZER_FILE, True, 1, "<u2"),
        ("byte_bpe_50k.json", False, 70_000, "<u4"),
    ],
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, by_word, end_id, id_type):
    rows = make_edge_case_rows()
    store_dir = tmp_path / "store"
    write_token_store(
        documents(spark, rows),
        str(store_dir),
        resolve_tokenizer_path(name),
        end_id,
        by_word,
    )
    store = TokenStore(spark, str(store_dir))
    expected = reference_token_ids(name, [text for _, text in rows], end_id)

    fetched = sorted(store.fetch(store.keys()).collect(), key=lambda row: row.start)
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in fetched]
    assert sorted(actual, key=repr) == sorted(
        zip((doc_id for doc_id, _ in rows), expected), key=repr
    )
    assert [doc_id for doc_id, _ in actual] == sorted(
        (row[0] for row in rows), key=lambda key: (key is None, key)
    )
    assert [row.start for row in fetched] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]
    payload = b"".join(
        path.read_bytes() for path in sorted(store_dir.glob("payload/*"))
    )
    assert np.frombuffer(payload, id_type).tolist() == [
        token for _, ids in actual for token in ids
    ]

    assert store.files.get(1_003).tolist() == expected[3]
    assert all(store.files.get(missing_id) is None for missing_id in range(500))
    keys_df = table(
        spark, "doc_id long", [(key,) for key in (*range(500), 1_003, 1_003)]
    )
    assert [row.doc_id for row in store.fetch(keys_df).collect()] == [1_003]


def test_writes_empty_store_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        1,
    )
    store = write_token_store(*args)
    assert store.fetch(store.keys()).isEmpty() and store.files.get(1) is None
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_stored_tokens_query_matches_sequential_encoding(spark, sample_dir):
    rows = sorted(
        read_stored_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    token_ids = reference_token_ids(
        queries.WORD_TOKENIZER_FILE, [row["text"] for row in rows], 1
    )
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, start in zip(
            rows, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert has_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_words_are_tokenized_once_despite_adjacent_punctuation_and_digits(monkeypatch):
    tokenizer = load_word_tokenizer()
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(
        token_store, "Tokenizer", Mock(from_str=lambda _: tokenizer_spy)
    )
    texts = [
        f"(Packet{mark}{number} naïve{number}{mark}"
        for mark, number in product(".,;:!?", range(200))
    ]

    ids = token_store._build_text_encoder(tokenizer.to_str(), by_word=True)(
        [text.encode() for text in texts]
    )

    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded_words = [
        word
        for call in tokenizer_spy.encode.call_args_list
        for word in call.args[0].split()
    ]
    assert sorted(encoded_words) == sorted([*"(.,;:!?", *string.digits, "naïve"])
    tokenizer_spy.model.tokenize.assert_called_once_with("packet")


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map(b"".join)))
def test_per_word_encoding_matches_whole_text_encoding(texts):
    encode_by_word, encode_whole_text = word_and_whole_encoders()
    assert encode_by_word(texts).to_pylist() == encode_whole_text(texts).to_pylist()


def test_per_word_encoding_matches_whole_text_encoding_for_all_ascii_pairs():
    encode_by_word, encode_whole_text = word_and_whole_encoders()
    texts = [
        bytes(pair) + suffix.encode()
        for pair in product(range(128), repeat=2)
        for suffix in ("", "e", "\u030c")
    ]
    assert encode_by_word(texts).to_pylist() == encode_whole_text(texts).to_pylist()


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("ipv6", normalized=True)]),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("ack", normalized=False)]),
        lambda tokenizer: tokenizer.add_tokens(
            [AddedToken("h2", normalized=False, single_word=True)]
        ),
        lambda tokenizer: tokenizer.add_special_tokens(["[pad_10]"]),
    ],
    ids=[
        "cased",
        "split at spaces",
        "normalised token",
        "token of letters",
        "single word",
        "special token",
    ],
)
def test_per_word_encoding_preserves_ids_for_modified_tokenizers(change):
    tokenizer = load_word_tokenizer()
    text = "Packets, IPV6 and h2 but not 3h25: x[pad_10]y 2024."
    change(tokenizer)
    ids = token_store._build_text_encoder(tokenizer.to_str(), by_word=True)(
        [text.encode()]
    )
    assert ids.to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids]
