"""Tests for substring deduplication. All texts are synthetic or come from the sample tables."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopscope.llm import queries, substring_dedup
from hopscope.llm.bucket_refinement import sort_suffixes
from hopscope.llm.documents import select_keyed_texts
from hopscope.llm.fragments import FragmentPartitioner
from hopscope.llm.parcels import unpack
from hopscope.llm.substring_dedup import find_hot_anchors, remove_repeated_substrings
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    has_same_rows,
)
from tests.support.tables import read_stored_rows


def reference_substring_dedup(rows, length):
    """Deduplicate by brute force, indexing every substring of ``length`` bytes in one dictionary."""
    texts = [
        (doc_id, 2**63 - 1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_ranks = {}
    for _, rank, text in sorted(texts, key=lambda row: row[1]):
        for start in range(len(text) - length + 1):
            min_ranks.setdefault(text[start : start + length], rank)
    for doc_id, rank, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if min_ranks[text[start : start + length]] < rank:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_reference(spark, rows, length=50, **dedup_options):
    actual = remove_repeated_substrings(
        documents(spark, rows), length, **dedup_options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], bytes(row.kept))
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_substring_dedup(rows, length), key=repr
    )


def make_record_batch(texts):
    return pa.record_batch(
        {"doc_id": range(len(texts)), "text_hash": [0] * len(texts), "text": texts}
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a" * 9, b"ab" * 6, b"b", b"\0", b"\xff"]), max_size=40),
    st.integers(1, 60),
)
def test_suffixes_are_sorted_up_to_given_depth(parts, depth):
    text = b"".join(parts)
    suffixes = sort_suffixes(text, depth, suffixes_at_once=5).tolist()
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=80), min_size=1, max_size=6), st.integers(8, 30))
def test_fragments_cover_each_window_once_and_colocate_duplicates(texts, length):
    occurrences, shard_by_window = [], {}
    for row in (
        row
        for table in FragmentPartitioner(length, 1_000).fragments(
            make_record_batch(texts)
        )
        for row in table.to_pylist()
    ):
        for offset in range(len(row["text"]) - length + 1):
            window = row["text"][offset : offset + length].decode()
            occurrences += [
                (row["doc_id"], start + offset, window) for start in row["starts"]
            ]
            assert shard_by_window.setdefault(window, row["home"]) == row["home"]
    expected = [
        (doc_id, pos, text[pos : pos + length])
        for doc_id, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]
    assert sorted(occurrences) == expected


def test_removes_substrings_found_in_lower_id_documents(spark):
    rows = [
        (3, "<0123456789>abcdefgh"),
        (1, "0123456789 0123456789"),
        (2, "abcdefg 23456789"),
        (4, "9>abcdefgh!"),
    ]
    result_df = remove_repeated_substrings(documents(spark, rows), length=8).selectExpr(
        "doc_id", "string(kept)"
    )
    assert has_same_rows(
        result_df,
        [(1, "0123456789 0123456789"), (2, "abcdefg "), (3, "<>abcdefgh"), (4, "!")],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    shared_text = "é" * 30
    ties = [
        (5, shared_text),
        (5, shared_text + "!"),
        (6, "è" + shared_text[:25]),
        (None, shared_text),
        *[(3_002, generate_prose(2, 30))] * 2,
    ]
    assert_matches_reference(
        spark,
        [
            *make_edge_case_rows(),
            *ties,
            (3_000, "a" * 400_000),
            (3_001, generate_prose(1, 70_000)[200_000:300_001]),
        ],
    )
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "length, sizes",
    [(9, {}), (24, {"shard_bytes": 2_000, "fan_out": 3})],
    ids=["near", "hops"],
)
def test_two_letter_alphabet_matches_reference(spark, length, sizes):
    rng = random.Random(length)
    rows = [
        (rng.randrange(150), "".join(rng.choices("ab", (5, 1), k=rng.randrange(400))))
        for _ in range(200)
    ]
    assert_matches_reference(spark, rows, length, **sizes)


def test_hot_anchors_are_spread_across_shards_to_avoid_skew(spark):
    phrase = " all rights reserved, see the terms of use "
    rows = [
        (seed, generate_prose(seed, 6) + phrase + generate_prose(-seed - 1_000, 6))
        for seed in range(600)
    ]
    hot_anchors = find_hot_anchors(
        select_keyed_texts(documents(spark, rows)), 50, limit=200
    )

    def max_shard_fraction(partitioner):
        [fragments] = partitioner.fragments(
            make_record_batch([text for _, text in rows])
        )
        return np.bincount(
            fragments.group_by(["text", "home"]).aggregate([])["home"]
        ).max() / len(fragments)

    assert (
        max_shard_fraction(FragmentPartitioner(50, 100))
        > 0.1
        > 0.03
        > max_shard_fraction(FragmentPartitioner(50, 100, hot_anchors))
    )
    assert_matches_reference(spark, rows, shard_bytes=20_000)


def test_retried_task_shuffles_same_data_regardless_of_row_order(spark, monkeypatch):
    shuffle_inputs = []
    original_at_shards = substring_dedup._at_shards
    monkeypatch.setattr(
        substring_dedup,
        "_at_shards",
        lambda df, *args: shuffle_inputs.append(df) or original_at_shards(df, *args),
    )
    rows = [(seed, generate_prose(seed % 7, 60)) for seed in range(30)]
    for ordered_rows in (rows, rows[::-1]):
        substring_dedup._find_repeated_spans(
            select_keyed_texts(documents(spark, ordered_rows).coalesce(1)),
            FragmentPartitioner(50, 16 * 9),
            3,
        )
    first_shuffle, second_shuffle, first_shuffle_retry, second_shuffle_retry = (
        sorted(
            (shard, repr(row))
            for shard, payload in df.collect()
            for row in unpack(pa.scalar(payload)).to_pylist()
        )
        for df in shuffle_inputs
    )
    assert (
        first_shuffle == first_shuffle_retry
        and second_shuffle == second_shuffle_retry != first_shuffle
    )


def test_repeated_passages_query_matches_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated_text),
            len(spans),
            hashlib.sha256(deduplicated_text).hexdigest(),
        )
        for doc_id, size, spans, deduplicated_text in reference_substring_dedup(
            rows, 50
        )
    ]
    assert has_same_rows(queries.repeated_passages(spark, sample_dir), expected)
