"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = (
    "above cell count digest fingerprint host ids kept length members node origin parcel part path position rank rest"
    " row salt shard size start text_hash trained_on trusted verdict was_cut"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "two\twords ",
    "Ünï ÇODE ß İ ǅ 中文 😀 e\u0301 \u0301x ΟΔΟΣ",
    "no\u00a0break\u2003wide\u0085next\x1cfile\u3000 end",
    "nul\0inside it's we'll 123 4567!!! <|endoftext|>",
    "  leading and   trailing  \n\n ",
    "a" * 3_000,
]


def table(spark, schema, rows):
    """Create a multi-partition DataFrame from ``rows``, with a dummy column for each missing ``CLASHING_NAMES`` entry."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    extra_columns = {
        name: lit("extra") for name in CLASHING_NAMES if name not in spark_schema.names
    }
    return (
        spark.createDataFrame(arrow_table, spark_schema)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    return table(spark, "doc_id long, text string, lang string", rows)


def generate_prose(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vö")
):
    """Generate Zipf-distributed text from a vocabulary of every sequence of three ``syllables``."""
    vocabulary = [
        first + second + third
        for first in syllables
        for second in syllables
        for third in syllables
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=num_words))


def make_edge_case_rows(long_words=70_000):
    """Return rows covering edge-case texts, a very long text, duplicate rows, and conflicting, null and min/max IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=1_000),
        (2_000, generate_prose(1, long_words)),
        *[(2_001, "the very same row")] * 3,
        (2_002, "one id with a first text"),
        (2_002, "and another that shares it"),
        (None, "the very same row"),
        (None, "a text without any id"),
        (-(2**63), "lowest of all ids"),
        (2**63 - 1, "highest possible number"),
    ]


def has_same_rows(df, expected):
    """Return whether ``df`` contains exactly the ``expected`` tuples, ignoring order."""
    return sorted(map(tuple, df.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
