import gc
import hashlib
import sys
import unicodedata

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hopscope.llm import queries
from hopscope.llm.byte_bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    TextEncoder,
    decode,
    encode,
    encode_and_decode,
    read_ranks,
)
from hopscope.llm.tables import resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, has_same_rows, table
from tests.support.tables import read_stored_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def by_merging(ranks):
    return make_reference_encoder(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return TextEncoder(ranks)


@settings(deadline=None, max_examples=500)
@given(st.text(st.characters(max_codepoint=0x7FF)) | st.text("aeintrs '\n-=0é中😀"))
def test_backtracking_matches_reference_encoder(encoder, by_merging, text):
    assert encoder.encode_texts([text.encode()]).to_pylist() == [by_merging(text)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=40),
)
def test_handles_arbitrary_rank_order_and_unreachable_tokens(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    assert BacktrackingEncoder(ranks).encode_piece(
        text.encode()
    ) == make_reference_encoder(ranks)(text)


def test_unicode_whitespace_splitting_matches_reference(encoder, by_merging):
    text = "".join(
        f"a {char}{char}'s{char} "
        for char in map(chr, range(sys.maxunicode))
        if char.isspace()
    )
    assert encoder.encode_texts([text.encode()]).to_pylist() == [by_merging(text)]


def test_splitting_of_new_unicode_letters_and_digits_matches_reference(
    encoder, by_merging
):
    chars = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode))))
    text = " ".join(f"{char}'s" for char in chars if unicodedata.category(char) == "Cn")
    texts = [b"\xff" + text.encode(), b"it's"]
    assert encoder.encode_texts(texts).to_pylist() == [
        by_merging(f"�{text}"),
        by_merging("it's"),
    ]


def test_encoding_cost_is_linear_in_piece_length(ranks):
    encoder = BacktrackingEncoder(ranks)
    call_counts = []
    for repeats in (1_000, 100_000):
        encoder._compatible.cache_clear()
        encoder.encode_piece(b"thereaaaaaaa" * repeats)
        call_counts.append(sum(encoder._compatible.cache_info()[:2]))
    assert call_counts[1] < 101 * call_counts[0]


def test_edge_case_rows_round_trip(spark, ranks, by_merging):
    expected = [
        (doc_id, by_merging(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert has_same_rows(
        decode(encode(documents(spark, make_edge_case_rows()), ranks), ranks), expected
    )
    assert has_same_rows(
        encode_and_decode(documents(spark, make_edge_case_rows()), ranks), expected
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [
        (1, None),
        (2, [None]),
        (3, [-1]),
        (4, [10**6]),
        (5, []),
        (6, [ranks[b"\xc3"]]),
    ]
    decoded = decode(table(spark, "doc_id long, ids array<int>", rows), ranks).drop(
        "ids"
    )
    assert has_same_rows(
        decoded, [(1, None), (2, None), (3, None), (4, None), (5, b""), (6, b"\xc3")]
    )


def test_accepts_empty_input_and_rejects_missing_byte_tokens(spark, ranks):
    assert decode(encode(documents(spark, []), ranks), ranks).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        encode(documents(spark, []), {b"a": 0})


def test_round_trip_query_matches_reference(spark, sample_dir, by_merging):
    def build_expected_row(doc_id, text, **_):
        ids = by_merging(text)
        hash_inputs = ",".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [
        build_expected_row(**row) for row in read_stored_rows(sample_dir, "documents")
    ]
    assert has_same_rows(queries.byte_bpe_round_trip(spark, sample_dir), expected)


def test_encoder_has_no_reference_cycles():
    encoder = TextEncoder({bytes([byte]): byte for byte in range(256)})
    assert encoder.encode_texts([b"ab"]).to_pylist() == [[97, 98]]
    gc.collect()
    del encoder
    assert gc.collect() == 0
