"""All texts in this module are synthetic or come from the sample tables."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopscope.llm.internal_matching import RangeSuccessor
from hopscope.llm.periodic_runs import find_periodic_runs, find_runs
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    has_same_rows,
)


def reference_runs(words, min_length):
    """Find periodic runs by brute force, comparing the word sequence with itself shifted by each period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        match_boundaries = np.diff(
            symbols[period:] == symbols[:-period], prepend=False, append=False
        )
        for start, end in np.flatnonzero(match_boundaries).reshape(-1, 2).tolist():
            if end + period - start >= max(min_length, 2 * period):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_run_removal(doc_id, text):
    words = (text or "").encode().split()
    runs = reference_runs(words, 12)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        doc_id,
        len(words),
        runs,
        b" ".join(word for i, word in enumerate(words) if i not in dropped).decode(),
    )


def detect_runs(symbols, min_length):
    return [*map(tuple, find_runs(np.array(symbols, np.int64), min_length).T.tolist())]


@given(
    st.permutations(range(20)),
    st.integers(0, 20),
    st.integers(0, 20),
    st.integers(0, 19),
)
def test_range_successor(values, start, size, bound):
    ranges = np.array([[start], [min(start + size, 20)]])
    expected = min(
        (value for value in values[start : start + size] if value > bound), default=20
    )
    assert RangeSuccessor(np.array(values)).after(ranges, np.array([bound])) == [
        expected
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=8), st.integers(1, 14)
        ),
        max_size=6,
    ),
    st.integers(1, 3),
    st.integers(2, 20),
)
def test_nested_repeats_match_reference(segments, copies, min_length):
    symbols = [
        symbol for pattern, repeats in segments for symbol in pattern * repeats
    ] * copies
    assert detect_runs(symbols, min_length) == reference_runs(symbols, min_length)


@pytest.mark.parametrize("shortest", [2, 12])
def test_highly_repetitive_sequences_match_reference(shortest):
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for symbols in (
        fibonacci,
        [i.bit_count() % 2 for i in range(2_000)],
        [0, 1] * 300 + [1, 0] * 300,
    ):
        assert detect_runs(symbols, shortest) == reference_runs(symbols, shortest)


def test_detects_minimum_length_run_for_every_period_and_offset():
    for period in range(1, 35):
        length = max(12, 2 * period)
        for start in range(17):
            symbols = [
                *range(100, 100 + start),
                *(i % period for i in range(length)),
                99,
            ]
            assert detect_runs(symbols, 12) == [(start, length, period)]


def test_worked_example(spark):
    text = "Buy  now!\n" + "click here " * 6 + "click Here"
    result = find_periodic_runs(documents(spark, [(1, text)])).selectExpr(
        "inline(runs)", "collapsed"
    )
    assert has_same_rows(result, [(2, 13, 2, "Buy now! click here Here")])


def test_edge_case_rows(spark):
    passage = generate_prose(3, 40) + " "
    rows = [
        *make_edge_case_rows(long_words=20_000),
        (1, "ha " * 11),
        (2, "ha " * 11),
        *[(3, passage * 3 + "ha " * 30_000)] * 2,
    ]
    actual = find_periodic_runs(documents(spark, rows), shard_bytes=10_000).collect()
    actual = [
        (row.doc_id, row.n_words, [*map(tuple, row.runs)], row.collapsed)
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        (reference_run_removal(*row) for row in rows), key=repr
    )
    assert find_periodic_runs(documents(spark, [])).isEmpty()
