import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hopscope.llm.hard_negatives import (
    HIGHEST_SCORE,
    NO_SCORE,
    _select_top_k_in_matrix,
    mine_hard_negatives,
)
from tests.llm.support import has_same_rows, table
from tests.support.tables import read_stored_rows


def embeddings(spark, rows):
    return table(
        spark,
        "vec_id long, embedding array<float>, label int, score string, vector string",
        rows,
    )


def reference_triples(rows, is_anchor, positives=5, negatives=10):
    """Yield triples by brute force: rank all rows per anchor, then filter the negatives for each positive."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if label is not None
        and vector is not None
        and all(x is not None and abs(x) < 1e30 for x in vector)
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        products = [
            ([a * b for a, b in zip(anchor, vector)], vec_id, label)
            for vec_id, vector, label in valid_rows
        ]
        scored = [
            (sum(terms), vec_id, label)
            for terms, vec_id, label in products
            if sum(map(abs, terms)) < 2**63
        ]
        scored = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1] is None, row[1] or 0),
        )
        for score, positive_id, _ in [row for row in scored if row[2] == anchor_label][
            :positives
        ]:
            candidates = [
                row
                for row in scored
                if row[2] != anchor_label and 30 * score <= 100 * row[0] <= 90 * score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                candidates[:negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, score, negative_score


@given(
    st.lists(st.tuples(st.integers(-3, 3), st.booleans()), min_size=1, max_size=20),
    st.lists(st.integers(-4, 4), max_size=4),
    st.sampled_from([1, 2**56, 2**57, 2**61]),
    st.integers(1, 4),
)
def test_selects_top_k_per_bucket_at_any_score_magnitude(cells, inner_bounds, scale, k):
    scores = [score * scale for score, _ in cells]
    mask = [is_eligible for _, is_eligible in cells]
    bounds = [NO_SCORE, *sorted(bound * scale for bound in inner_bounds), HIGHEST_SCORE]
    ranked = sorted(
        (score, column) for column, score in enumerate(scores) if mask[column]
    )
    expected = [
        (0, upper, column)
        for lower, upper in zip(bounds, bounds[1:])
        for column in [column for score, column in ranked if lower < score <= upper][
            -k:
        ]
    ]
    assert (
        list(
            zip(
                *_select_top_k_in_matrix(
                    np.array([scores]), np.array([mask]), np.array([bounds]), k
                )
            )
        )
        == expected
    )


def test_batched_anchor_scoring_with_skewed_labels(spark):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(1, 400) / 256], rng.randrange(4_000) if n % 3 else -1)
        for n in range(12_000)
    ]
    triples = mine_hard_negatives(embeddings(spark, rows), col("vec_id") % 4 == 0)
    expected = reference_triples(rows, lambda vec_id: vec_id % 400 == 0)
    assert has_same_rows(triples.filter("anchor_id % 400 = 0"), expected)


def test_worked_example(spark):
    values = [
        (1, 0),
        (100, 0),
        (50, 0),
        (91, 1),
        (90, 1),
        (45, 2),
        (45, 1),
        (15, 1),
        (14, 1),
    ]
    rows = [
        (vec_id, [float(value)], label) for vec_id, (value, label) in enumerate(values)
    ]
    triples = mine_hard_negatives(
        embeddings(spark, rows), col("vec_id") == 0, negatives=4, scale=1
    )
    expected = [(1, 1, 4), (1, 2, 5), (1, 3, 6), (2, 1, 5), (2, 2, 6), (2, 3, 7)]
    assert has_same_rows(triples.select("positive_id", "rank", "negative_id"), expected)


@pytest.mark.parametrize("block_components", [300, 10**6])
def test_ties_and_edge_case_rows(spark, block_components):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-3, 5) / 512 for _ in range(4)], rng.randrange(3))
        for n in range(200)
    ]
    rows += [(n, [1 / 256] * 4, n % 2) for n in range(200, 300)]
    rows += [
        (300, None, 1),
        (305, [1.0], None),
        (310, [None, 1.0], 1),
        (315, [math.nan], 1),
        (320, [-math.inf], 1),
    ]
    rows += [
        (325, [], 1),
        (330, [2**-7] * 9, 2),
        (335, [3e38], 0),
        (340, [1.0], 7),
        *[(None, [2**-7] * 3, 0)] * 2,
    ]
    rows += [
        rows[5],
        rows[6],
        (10, [2**-7], 1),
        *((345 + n, [2.0**22 - n * 2**19, 2**-8], n // 2) for n in range(4)),
    ]
    rows += [(350, [2.0**40], 0)]
    triples = mine_hard_negatives(
        embeddings(spark, rows),
        col("vec_id") % 5 == 0,
        block_components=block_components,
    )
    expected = list(
        reference_triples(rows, lambda vec_id: vec_id is not None and vec_id % 5 == 0)
    )
    assert max(row[-1] for row in expected) > 2**53 and has_same_rows(triples, expected)


def test_empty_input_or_no_anchors(spark):
    assert mine_hard_negatives(embeddings(spark, []), lit(True)).isEmpty()
    assert mine_hard_negatives(embeddings(spark, [(1, [1.0], 1)]), lit(False)).isEmpty()


def test_sample_embeddings(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_stored_rows(sample_dir, "embeddings")
    ]
    triples = mine_hard_negatives(
        embeddings(spark, rows), col("vec_id") % 20 == 0, 7, 3
    )
    assert has_same_rows(
        triples, reference_triples(rows, lambda vec_id: vec_id % 20 == 0, 7, 3)
    )
