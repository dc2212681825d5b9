import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hopscope.llm import queries
from hopscope.llm.decontamination import find_contamination, remove_contamination
from hopscope.llm.fm_index import FMIndex
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    has_same_rows,
    table,
)
from tests.support.tables import read_stored_rows

# Synthetic benchmark items and contaminated documents.
QUESTION = "Which of the twelve moons of Zoré has most lakes, and why is that?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "red fox"),
    (None, "中文"),
    (3, None),
    (4, "?!"),
    (5, "ha " * 12),
    (6, " ".join(generate_prose(1, 70_000).split()[-11:])),
]
CONTAMINATED_DOCS = [
    (1, f"É, then: {QUESTION.replace('of', 'OF').replace(' ', '_')} Fine."),
    (2, "which of the twelve moons of Zoré has most"),
    (3, "lakes and why is that red"),
    (4, "fox, Red-Fox red fox! a red fox"),
    (5, "ha " * 25),
    (6, QUESTION.replace("é", "É")),
]


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(rows, items):
    ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ids_by_ngram[tuple(words[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ids_by_ngram))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for start, end in (
            (start, start + size)
            for size in lengths
            for start in range(len(words) - size + 1)
        ):
            if item_ids := ids_by_ngram.get(tuple(words[start:end])):
                matched_positions.update(range(start, end))
                matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, "item_id long, text string", BENCHMARK_ITEMS)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 2, 5]), max_size=150),
    st.lists(
        st.lists(st.sampled_from([0, 1, 1, 2, 2, 3, 5, 9]), min_size=1, max_size=4),
        min_size=1,
    ),
)
def test_fm_index_locates_every_occurrence(text, patterns):
    index = FMIndex(np.array(text, int))
    lengths = np.array([*map(len, patterns)])
    for pattern, row, count in zip(
        patterns, *index.search(np.concatenate(patterns), np.cumsum(lengths), lengths)
    ):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 1, "broadcast_bytes": 0}], ids=["broadcast", "stored"]
)
def test_contamination_matches_brute_force_ngram_scan(spark, benchmark, sizes):
    rows = [*CONTAMINATED_DOCS, *make_edge_case_rows()]
    result = find_contamination(documents(spark, rows), benchmark, **sizes)
    assert has_same_rows(
        result.drop("spans"), reference_contamination(rows, BENCHMARK_ITEMS)
    )


def test_adjacent_spans_are_merged(spark, benchmark):
    [row] = find_contamination(
        documents(spark, CONTAMINATED_DOCS[3:4]), benchmark
    ).collect()
    assert row.spans == [(1, 4, 5, 20), (6, 2, 24, 31)]


def test_removes_spans_iteratively_and_preserves_clean_rows(spark, benchmark):
    clean_rows = [
        *make_edge_case_rows(long_words=50)[:6],
        *CONTAMINATED_DOCS[1:3],
        (None, "same"),
        (None, "same"),
    ]
    docs = documents(
        spark,
        [
            CONTAMINATED_DOCS[0],
            CONTAMINATED_DOCS[4],
            (7, "a red red fox fox b"),
            *clean_rows,
        ],
    ).withColumn("n", lit(-1))
    result = remove_contamination(docs, benchmark, length_column="n")
    assert result.dtypes == docs.dtypes
    expected = [
        (1, "É, then: ? Fine.", 16),
        (7, "a  b", 4),
        *((*row, -1) for row in clean_rows),
    ]
    assert has_same_rows(result.select("doc_id", "text", "n"), expected)


def test_empty_documents_or_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    result = find_contamination(documents(spark, CONTAMINATED_DOCS), benchmark.limit(0))
    assert has_same_rows(
        result.drop("spans"), reference_contamination(CONTAMINATED_DOCS, [])
    )


def test_query_matches_brute_force_ngram_scan(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_stored_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in reference_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected) and has_same_rows(
        queries.benchmark_overlap(spark, sample_dir), expected
    )
