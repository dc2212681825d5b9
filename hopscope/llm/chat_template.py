r"""A reversible chat template with a loss mask.

Each turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. Text is escaped by adding a backslash wherever ``<``
is followed by zero or more backslashes and ``|``, so it can never contain a special token. All other text is
unchanged. Roles are URL-encoded.
"""

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    lit,
    pandas_udf,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from hopscope.llm.documents import text_or_empty
from hopscope.llm.reply_trees import select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape_special_tokens(text: Column) -> Column:
    """Escape ``text`` so that it never contains the special token prefix ``<|``."""
    return when(
        text.contains("|"), regexp_replace(text, r"<(?=\\*+\|)", r"<\\")
    ).otherwise(text)


def unescaped(text: Column) -> Column:
    """Reverse :func:`escape_special_tokens`."""
    return when(
        text.contains("|"), regexp_replace(text, r"<\\(?=\\*+\|)", "<")
    ).otherwise(text)


def format_conversations(
    messages: DataFrame, paths_per_tree: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format each path from :func:`~hopscope.llm.reply_trees.select_best_paths` as one training example.

    Returns ``conv_id``, ``rank``, ``path_score``, the ``formatted`` text and its ``loss_spans``: the zero-based
    ``start`` and ``length``, in code points, of the escaped text of each ``trained_role`` turn. Null roles and texts
    are treated as empty, and empty text gets a zero-length span. Texts are never truncated. Path selection handles
    ties, duplicate rows and null ids.
    Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    header = concat(lit(TURN_START), url_encode(text_or_empty("role")), lit("\n"))
    turns_df = select_best_paths(messages, paths_per_tree).withColumn(
        "text", escape_special_tokens(text_or_empty())
    )
    running_window = (
        Window.partitionBy("conv_id", "rank")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.sum(F.length("turn")).over(running_window) - len(TURN_END) - col("length")
    spans_df = (
        turns_df.withColumns(
            {
                "turn": concat(header, "text", lit(TURN_END)),
                "length": F.length("text").cast("long"),
            }
        )
        .withColumn("start", start)
        .withColumn(
            "span", when(col("role") == trained_role, struct("start", "length"))
        )
    )
    sorted_turns = sort_array(collect_list(struct("position", "turn", "span"))).alias(
        "turns"
    )
    return (
        spans_df.groupBy("conv_id", "rank", "path_score")
        .agg(sorted_turns)
        .withColumns(
            {
                "formatted": array_join("turns.turn", ""),
                "loss_spans": array_compact("turns.span"),
            }
        )
        .drop("turns")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = substr(header, lit(len(TURN_START) + 1))
        text = substr(turn, F.length(header) + 2)
        return struct(url_decode(role).alias("role"), unescaped(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span."""

    # Spark's substring() rescans code points from the start for every span, which is too slow for long conversations.
    @pandas_udf("array<string>")
    def slice_spans(
        texts: pd.Series, starts: pd.Series, lengths: pd.Series
    ) -> pd.Series:
        rows = zip(texts, starts, lengths)
        return pd.Series(
            [
                [text[start : start + length] for start, length in zip(*spans)]
                for text, *spans in rows
            ],
            dtype=object,
        )

    return transform(
        slice_spans(formatted, loss_spans["start"], loss_spans["length"]), unescaped
    )


def summarize_formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss span text parsed from formatted conversations."""
    formatted = col("formatted")
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    return conversations.select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        array_join(extract_loss_span_texts(formatted, col("loss_spans")), "").alias(
            "masked"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
