"""Ready-to-run reports over a directory of corpus tables, each a function of ``(spark, data_dir)``.

Each report applies one operator to a whole table. Large outputs, such as token ids, are reported as digests so that
runs can be compared. Where a report can be expressed in SQL, a ``*_SQL`` constant holds the equivalent DuckDB query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    crc32,
    expr,
    format_string,
    length,
    sha2,
    size,
    struct,
    substring_index,
    to_json,
    transform,
)

from hopscope.llm import byte_bpe
from hopscope.llm.decontamination import find_contamination
from hopscope.llm.exact_dedup import find_exact_duplicates
from hopscope.llm.hard_negatives import mine_hard_negatives
from hopscope.llm.html_text import extract_text
from hopscope.llm.lm_scoring import score_documents
from hopscope.llm.periodic_runs import find_periodic_runs
from hopscope.llm.quality import classify_quality
from hopscope.llm.simhash import find_near_duplicates
from hopscope.llm.substring_dedup import remove_repeated_substrings
from hopscope.llm.tables import (
    read_corpus_table,
    resolve_tokenizer_path,
    read_trusted_ids,
)
from hopscope.llm.token_store import write_token_store
from hopscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_rules,
    classify_urls,
    train_url_model,
)
from hopscope.plans.lineage import fresh_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document of its exact-duplicate group, ignoring whitespace."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return duplicates.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance at most 3)."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "kept")


def run_bpe_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, token count, and digests of the ids and the decoded text."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    # to_json joins the ids with commas without allocating a string per id, as a cast would.
    ids_csv = substring_index(substring_index(to_json("ids"), "[", -1), "]", 1)
    return byte_bpe.encode_and_decode(docs, ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, and decode it again."""
    return run_bpe_round_trip(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL. URLs labelled by the rules train the model that classifies the rest."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, train_url_model(apply_rules(pages, URL_RULES))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page, preserving its layout."""
    return extract_text(read_corpus_table(spark, data_dir, "pages"))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents into a token store at ``output``, and read each back by its key."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    store = write_token_store(
        docs,
        output or fresh_path(spark, "tokens"),
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return classify_quality(docs, read_trusted_ids(spark, data_dir)).drop("text_hash")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on 80% of the corpus, split by a checksum of the id."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~held_out
    ).select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of all runs and the collapsed text."""
    sortable_runs = transform(
        "runs",
        lambda run: struct(
            -run["length"], run["start"], run["period"], run.alias("run")
        ),
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        find_periodic_runs(docs, shortest=12)
        .withColumn("longest", array_min(sortable_runs)["run"])
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 50-byte substrings, and report each document's bytes removed and a digest of the rest."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """For every hundredth id, mine five positives with ten hard negatives each, at 30-90% of the positive's score."""
    is_anchor = col("vec_id") % 100 == 0
    return mine_hard_negatives(
        embeddings, is_anchor, positives=5, negatives=10, percent_range=(30, 90)
    )
