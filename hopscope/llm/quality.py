"""Quality filter that rejects documents with unusually high perplexity under a language model of trusted text."""

from itertools import accumulate
from math import log10

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    octet_length,
    percentile,
    struct,
)

from hopscope.llm import kneser_ney
from hopscope.llm.documents import ROW_KEY, drop_rejected_rows, select_keyed_texts
from hopscope.llm.sampling import sample_by_lowest_hash
from hopscope.plans.crowding import broadcast_if_small, lookup_join
from hopscope.plans.lineage import scratch_table
from hopscope.session import eager_shuffle_cleanup


def _build_catalog(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return each row's key, ``lang``, ``size`` in bytes and ``trusted`` flag."""
    metadata = select_keyed_texts(docs, "lang").select(
        *ROW_KEY, "lang", octet_length("text").alias("size")
    )
    trusted_ids = scratch_table(
        trusted.select(
            col("doc_id").cast("long"), lit(True).alias("trusted")
        ).distinct()
    )
    return scratch_table(
        lookup_join(
            metadata, trusted_ids, "doc_id", trusted_ids.count(), "text_hash", "left"
        ).fillna(False)
    )


def _sample_training_texts(
    catalog: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return the ``text_hash`` of each training text. Splitting by hash keeps duplicate texts in the same split."""
    eligible = catalog.filter(
        col("trusted") & (col("text_hash") % 3 != 0) & (col("size") <= max_bytes)
    )
    candidates = sample_by_lowest_hash(
        eligible.select("text_hash", "size"), col("text_hash"), max_documents
    ).collect()
    cumulative_bytes = accumulate(row.size for row in candidates)
    selected_hashes = [
        row.text_hash
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    return (
        eligible.filter(col("text_hash") <= max(selected_hashes, default=None))
        .select("text_hash")
        .distinct()
    )


def _compute_perplexity_thresholds(
    held_out: DataFrame, quantile: float, prior_documents: float
) -> tuple[DataFrame, float | None]:
    """Return the log-perplexity threshold (``limit``) for each ``language``, and the global threshold."""
    # Rounding bounds the aggregate's histogram at a few thousand values, however many documents there are.
    quantile_expr = percentile(F.round("log_perplexity", 3), quantile)
    global_limit = held_out.agg(quantile_expr).first()[0]
    adjustment = (
        (greatest(quantile_expr, lit(global_limit)) - quantile_expr)
        * prior_documents
        / (count("*") + prior_documents)
    )
    return (
        scratch_table(
            held_out.groupBy("language").agg(
                (quantile_expr + adjustment).alias("limit")
            )
        ),
        global_limit,
    )


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 2.0,
    prior_documents: float = 10,
    order: int = 3,
    stutters_unknown: bool = True,
    training_documents: int = 50_000,
    training_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Classify ``docs`` (``doc_id``, ``text``, ``lang``) by perplexity, using the ``trusted`` ids as the reference.

    A model (see :func:`~hopscope.llm.kneser_ney.train` for ``order`` and ``stutters_unknown``) is trained on a sample
    of two thirds of the distinct trusted texts, capped at ``training_documents`` and ``training_bytes``. Documents
    are scored without truncation. A language's ``threshold`` is ``tolerance`` times the ``quantile`` of the
    perplexities of all its held-out trusted documents, so almost nothing is dropped from a clean corpus.

    Small samples underestimate a high quantile, so a language's quantile is shrunk towards the global quantile when
    it is below it, with the global value weighted as ``prior_documents`` documents. A language with no held-out
    documents falls back to the global quantile and has ``is_calibrated`` set to false. If no language has any, there
    is no threshold and all rows are kept.

    Returns, for every row, ``doc_id``, ``kept``, ``perplexity``, ``threshold``, ``is_calibrated``, ``lang`` and
    ``text_hash``. The threshold is inclusive. A null text is treated as empty and scored on its end token alone; a
    null ``lang`` is treated as the empty string; a null id is never trusted. Duplicate rows get the same result.
    Extra columns are ignored regardless of name, and empty input gives empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        catalog = _build_catalog(docs, trusted)
        sample = scratch_table(
            _sample_training_texts(catalog, training_documents, training_bytes)
        )
        sample = broadcast_if_small(sample, training_documents)
        texts = scratch_table(
            select_keyed_texts(docs)
            .join(sample, "text_hash", "left_semi")
            .select("text")
            .distinct()
        )
        model = kneser_ney.train(texts, order, stutters_unknown)
    scores = kneser_ney.compute_log_perplexities(
        docs, model, catalog.agg(F.sum("size")).first()[0] or 0
    )

    # Wrapping the join key in a struct makes the join null-safe, so rows with a null id still match.
    row_key = struct(*ROW_KEY).alias("row_key")
    scored = scratch_table(
        catalog.join(sample.withColumn("trained_on", lit(True)), "text_hash", "left")
        .select("*", row_key, coalesce("lang", lit("")).alias("language"))
        .join(scores.select(row_key, "log_perplexity"), "row_key")
        .drop("row_key")
        .fillna(False)
    )
    language_limits, global_limit = _compute_perplexity_thresholds(
        scored.filter("trusted AND NOT trained_on"), quantile, prior_documents
    )
    log_threshold = coalesce("limit", lit(global_limit)) + log10(tolerance)
    return lookup_join(
        scored, language_limits, "language", language_limits.count(), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce(F.round("log_perplexity", 3) <= log_threshold, lit(True)).alias(
            "kept"
        ),
        F.pow(10, "log_perplexity").alias("perplexity"),
        F.pow(10, log_threshold).alias("threshold"),
        isnotnull("limit").alias("is_calibrated"),
        "lang",
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, **settings: float
) -> DataFrame:
    """Drop the rows that :func:`classify_quality` rejects, and their duplicates, preserving all columns of ``docs``."""
    return drop_rejected_rows(docs, classify_quality(docs, trusted, **settings))
