"""Filter URLs with host and path rules, falling back to logistic regression on hashed character n-grams.

Everything, including the training gradients, uses column expressions; no Python runs on the executors.
"""

import string
from collections.abc import Mapping, Sequence
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from hopscope.llm.sampling import sample_by_lowest_hash
from hopscope.plans.lineage import checkpoint_df

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
STEP_SIZE, MOMENTUM = 0.1, 0.8
# Keeps updates for rare n-grams small so the model does not overfit to individual URLs.
STEP_DAMPING = 0.02


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty without ``://``."""
    host = coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), lit(""))


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the matching ``rule`` and ``verdict`` (null if unmatched).

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``. A rule matches its
    host and all subdomains. The longest matching rule takes precedence, with ties broken by code point order.
    """
    if set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW!r} or {BLOCK!r}")
    host, path = col("host"), col("path")

    def match_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        return when(
            is_match, struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        )

    sorted_rules = sorted(rules, key=lambda rule: (-len(rule), rule))
    best_match = coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
    parsed_df = pages.select(
        "page_id",
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    return parsed_df.withColumn("fitting", best_match).select(
        *parsed_df.columns, "fitting.*"
    )


def _hash_ngram_features(host: Column, path: Column, num_buckets: int) -> Column:
    """Hash the n-grams of the host and path, with boundary markers, into buckets. Bucket 0 is the intercept."""

    def hash_ngrams(part: str, text: Column, length: int) -> Column:
        # A lookahead finds overlapping n-grams in one pass, whereas substring() would rescan for each one.
        ngrams = regexp_extract_all(
            concat(lit("^"), text, lit("$")), lit(f"(?s)(?=(.{{{length}}}))."), 1
        )
        return transform(
            ngrams,
            lambda ngram: pmod(F.hash(lit(part), ngram), lit(num_buckets - 1)) + 1,
        )

    parts = {"host": host, "path": path}
    return concat(
        array(lit(0)),
        *(
            hash_ngrams(*part, length)
            for part in parts.items()
            for length in NGRAM_LENGTHS
        ),
    )


def _predict_block_probability(features: Column, weights: Sequence[float]) -> Column:
    # One string, which the optimiser folds into a constant array, is far cheaper to plan than a literal per weight.
    weight_array = split(lit(",".join(map(repr, weights))), ",").cast("array<double>")
    return 1 / (
        1
        + exp(
            -aggregate(
                features, lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
            )
        )
    )


def train_url_model(
    labelled_urls: DataFrame,
    num_buckets: int = 2**14,
    num_steps: int = 25,
    l2_penalty: float = 1e-4,
    max_examples: int = 5_000,
) -> list[float]:
    """Train a logistic regression to predict ``verdict`` from ``url``, and return one weight per hash bucket.

    Runs ``num_steps`` iterations of AdaGrad with momentum and L2 regularisation on a hash-based sample of at most
    ``max_examples`` distinct rows. Rows with a verdict other than ``allow`` or ``block`` are ignored. If there are
    no examples, all weights are zero.
    """
    url = col("url")
    valid_df = labelled_urls.select("url", "verdict").filter(
        col("verdict").isin(ALLOW, BLOCK)
    )
    train_df = checkpoint_df(
        sample_by_lowest_hash(valid_df, xxhash64(url), max_examples).select(
            _hash_ngram_features(
                extract_host(url), extract_path(url), num_buckets
            ).alias("features"),
            (col("verdict") == BLOCK).cast("double").alias("target"),
        )
    )
    num_examples = train_df.count()
    weights, velocities, squared_grad_sums = ([0.0] * num_buckets for _ in range(3))
    for _ in range(num_steps if num_examples else 0):
        error = _predict_block_probability(col("features"), weights) - col("target")
        errors_df = train_df.withColumn("error", error).select(
            "error", explode("features").alias("bucket")
        )
        for bucket, error_sum in (
            errors_df.groupBy("bucket").sum("error").take(num_buckets)
        ):
            gradient = error_sum / num_examples + l2_penalty * weights[bucket]
            squared_grad_sums[bucket] += gradient**2
            step = (
                STEP_SIZE * gradient / (sqrt(squared_grad_sums[bucket]) + STEP_DAMPING)
            )
            velocities[bucket] = MOMENTUM * velocities[bucket] - step
            weights[bucket] += velocities[bucket]
    return weights


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], weights: Sequence[float]
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and predicted ``block_probability``.

    A matching rule sets the verdict (see :func:`apply_rules`). Otherwise the URL is blocked only if its probability
    is strictly above 0.5. A null or empty URL has an empty host and path, and URLs are never truncated. Rows are
    classified independently without a shuffle, so null and duplicate ids pass through.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    probability = _predict_block_probability(
        _hash_ngram_features(col("host"), col("path"), len(weights)), weights
    )
    model_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        apply_rules(pages, rules)
        .drop("url")
        .withColumn("block_probability", probability)
        .withColumn("verdict", coalesce("verdict", model_verdict))
    )
