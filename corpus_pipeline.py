"""Convert raw documents to token IDs: quality filtering, exact and near deduplication, decontamination, tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but
the last stage preserve their input columns, including any extra ones. Every stage treats null text as an empty string,
treats a null ID as a regular ID, processes text without truncation, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hopscope.llm.decontamination import remove_contamination
from hopscope.llm.exact_dedup import drop_exact_duplicates
from hopscope.llm.quality import drop_low_quality
from hopscope.llm.queries import run_bpe_round_trip
from hopscope.llm.simhash import drop_near_duplicates
from hopscope.llm.tables import read_corpus_table, read_trusted_ids
from hopscope.plans.lineage import fresh_path, write_table
from hopscope.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a model fitted on the trusted documents. Threshold ties and duplicates are kept."""
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text (identical rows too), ignoring whitespace. Keep the longest text, then the smallest ID."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per SimHash cluster (3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark 10-grams and drop fully contaminated documents. Duplicates are cleaned identically."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return remove_contamination(
        docs, benchmark_df, window_words=10, length_column="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-level BPE ``ids``, the token count, and digests of the IDs and the decoded text."""
    return run_bpe_round_trip(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order. Each writes a new table to ``<output>/<stage>``, which the next stage reads."""
    output = output or fresh_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the final document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the table of each stage")
    args = parser.parse_args()
    run(get_session(), args.tables, args.output).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
