import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import length

from hopscope.llm import queries
from hopscope.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from hopscope.plans.lineage import scratch_table
from tests.llm.support import documents, make_edge_case_rows, has_same_rows

TEXT_VARIANTS = ["hot text", "hottext", "h o t\ttext", "ho t te xt", "Hot text"]
ROWS = [
    *((doc_id, TEXT_VARIANTS[doc_id % 5]) for doc_id in range(90, 0, -1)),
    *make_edge_case_rows(),
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, text) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest, text


@pytest.mark.parametrize("crowded_rows", [2, 1_000], ids=["salted", "unsalted"])
def test_duplicate_groups_match_reference(spark, crowded_rows):
    result = find_exact_duplicates(documents(spark, ROWS), crowded_rows=crowded_rows)
    assert has_same_rows(
        result.drop("text_hash"), [row[:5] for row in reference_exact_dedup(ROWS)]
    )


def test_hash_collisions_do_not_merge_groups(spark):
    result = find_exact_duplicates(
        documents(spark, ROWS), digest=lambda text: length(text) % 2, crowded_rows=2
    )
    assert has_same_rows(
        result.drop("digest", "text_hash"),
        [row[:4] for row in reference_exact_dedup(ROWS)],
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(spark, ROWS)
    result = drop_exact_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert has_same_rows(
        result.select("doc_id", "text"),
        [(row[0], row[5]) for row in reference_exact_dedup(ROWS) if row[3]],
    )


@pytest.mark.parametrize("crowded_rows", [2, 1_000], ids=["salted", "unsalted"])
def test_text_is_shuffled_once_before_final_stage(
    spark, monkeypatch, capsys, crowded_rows
):
    monkeypatch.setattr(
        "hopscope.llm.exact_dedup.scratch_table",
        lambda df: df.explain() or scratch_table(df),
    )
    find_exact_duplicates(documents(spark, ROWS), crowded_rows=crowded_rows)
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_duckdb_reference(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert has_same_rows(
            queries.exact_duplicates(spark, sample_dir),
            connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall(),
        )
