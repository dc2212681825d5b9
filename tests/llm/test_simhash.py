import random
import re
import string
from collections import defaultdict

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from hopscope.llm import queries
from hopscope.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_fingerprint_components,
    build_grid_masks,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    has_same_rows,
    table,
)
from tests.support.tables import read_stored_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * votes.count("1") > len(hash_bits))) for votes in zip(*hash_bits)
        ),
        2,
    )


def reference_components(values, max_distance=3):
    unvisited, components = set(values), []
    while unvisited:
        component = [unvisited.pop()]
        for value in component:
            neighbors = {
                other
                for other in unvisited
                if (value ^ other).bit_count() <= max_distance
            }
            component += neighbors
            unvisited -= neighbors
        components.append(frozenset(component))
    return components


def reference_groups(rows):
    """Yield each row's document ID, its fingerprint and the minimum document ID in its connected component."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for component in reference_components(value for _, value in fingerprints):
        members = [row for row in fingerprints if row[1] in component]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*row, component_id) for row in members)


@settings(deadline=None)
@given(
    st.sampled_from([1, 10**6, 10**11]),
    st.sampled_from([1, 2, 4, 8]),
    st.sets(st.integers(0, 63), max_size=5),
)
def test_at_least_one_grid_mask_excludes_all_flipped_bits(
    point_count, segment_bits, flipped_bits
):
    masks = build_grid_masks(point_count, len(flipped_bits), segment_bits)
    assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


def test_grid_count_grows_with_corpus_size():
    assert [
        len(build_grid_masks(count, 3, 2)) for count in (10**4, 10**6, 10**8, 10**11)
    ] == [4, 10, 20, 120]


@pytest.mark.parametrize(
    "max_distance, segment_bits, cell_limit", [(3, 2, 16), (2, 8, 1_024)]
)
def test_components_match_all_pairs_reference(
    spark, max_distance, segment_bits, cell_limit
):
    rng, values = random.Random(2), {0, 2**64 - 1}
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.add(value)
    values |= {value ^ rng.getrandbits(16) << 20 for _ in range(120)}
    fingerprints_df = table(
        spark, "fingerprint long", [(value - (value >> 63 << 64),) for value in values]
    )
    actual = defaultdict(set)
    for value, representative in find_fingerprint_components(
        fingerprints_df, max_distance, segment_bits, cell_limit
    ).collect():
        actual[representative].add(value % 2**64)
    expected = {
        component
        for component in reference_components(values, max_distance)
        if len(component) > 1
    }
    assert set(map(frozenset, actual.values())) == expected


def test_finds_and_drops_near_duplicates_with_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, f"{generate_prose(5, 900)} {doc_id}") for doc_id in range(5)),
    ]
    docs_df = documents(spark, rows)
    expected = list(reference_groups(rows))
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicates(docs_df).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {
        component_id for doc_id, _, component_id in expected if doc_id in range(5)
    } == {0}

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert has_same_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in set(expected) if row[0] == row[2]],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_reference(spark, sample_dir):
    groups = reference_groups(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    )
    expected = [
        (doc_id, f"{value:016x}", component_id, doc_id == component_id)
        for doc_id, value, component_id in groups
    ]
    assert has_same_rows(queries.near_duplicates(spark, sample_dir), expected)
