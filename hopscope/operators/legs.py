"""Parse a long message stream in parallel, even though each message's offset depends on the previous message.

In each byte range of the stream, the first position that looks like a message start becomes a candidate boundary,
and a task speculatively parses the *split* from there to the next candidate. The first split's start is known, so a
candidate is verified when the preceding verified split ends there on a message boundary. If a split overruns a
candidate, the candidate is discarded and the stream is parsed again. Results never depend on the candidates chosen.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    decode,
    desc,
    lit,
    nullif,
    regexp_instr,
    when,
)

from hopscope.functions.arithmetic import floor_div
from hopscope.operators.reassembly import STREAM_KEYS
from hopscope.plans.lineage import scratch_table
from hopscope.plans.shaping import union_all

SPLIT_KEYS = (*STREAM_KEYS, "start", "stop")
# Split outcomes: reached the stop on a message boundary, reached it mid-message, or ended permanently before it.
MET, OVERRAN, ENDED = "met", "overran", "ended"
MAX_ATTEMPTS = 6

# Maps rows with the ``SPLIT_KEYS`` columns to messages, numbered from 1 in ``message_number``, plus a final row per
# split with its ``outcome`` and message count. A null ``stop`` means the end of the stream.
SplitParser = Callable[[DataFrame], DataFrame]


def _byte_range_index(leg_bytes: int) -> Column:
    return coalesce(floor_div(col("position"), leg_bytes), lit(0)).alias("stretch")


def _guess_split_starts(
    rows: DataFrame, start_pattern: str, leg_bytes: int
) -> DataFrame:
    """For streams that span several byte ranges, return each range with its candidate start (``guess``), if any."""
    offset = regexp_instr(decode("content", "ISO-8859-1"), lit(start_pattern))
    is_after_first_range = col("position") >= leg_bytes
    candidate_start = F.min(
        when(is_after_first_range, col("position") + nullif(offset, lit(0)) - 1)
    ).alias("guess")
    long_streams = rows.filter(is_after_first_range).select(*STREAM_KEYS).distinct()
    return (
        rows.join(long_streams, list(STREAM_KEYS), "left_semi")
        .groupBy(*STREAM_KEYS, _byte_range_index(leg_bytes))
        .agg(candidate_start)
    )


def _assign_splits(
    rows: DataFrame, byte_ranges: DataFrame, leg_bytes: int
) -> DataFrame:
    """Add the split's ``start`` and ``stop`` to each row. A chunk spanning a candidate boundary goes to both splits."""
    stream_window = Window.partitionBy(*STREAM_KEYS).orderBy("stretch")
    prev_start = coalesce(
        F.max("guess").over(stream_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(1),
    )
    next_start = F.min("guess").over(
        stream_window.orderBy(desc("stretch")).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    boundaries = byte_ranges.withColumns({"before": prev_start, "after": next_start})
    splits_expr = (
        "stack(2, nvl(before, 1L), nvl(guess, after), guess, after) AS (start, stop)"
    )
    overlaps_split = "start IS NOT NULL AND (position >= stop OR position + length(content) <= start) IS NOT TRUE"
    rows_with_boundaries = rows.select("*", _byte_range_index(leg_bytes)).join(
        boundaries, [*STREAM_KEYS, "stretch"], "left"
    )
    return rows_with_boundaries.selectExpr(*rows.columns, splits_expr).filter(
        overlaps_split
    )


def _get_verified_splits(parsed: DataFrame) -> DataFrame:
    """Return splits with a verified start, with their ``messages_before`` count and the stream's ``is_finished`` flag."""
    stream_window = Window.partitionBy(*STREAM_KEYS).orderBy("start")
    preceding_window = stream_window.rowsBetween(Window.unboundedPreceding, -1)
    outcome = col("outcome")
    return (
        parsed.filter(outcome.isNotNull())
        .withColumn("is_reached", count_if(outcome != MET).over(preceding_window) == 0)
        .filter("is_reached")
        .select(
            *STREAM_KEYS,
            "start",
            coalesce(F.sum("message_number").over(preceding_window), lit(0)).alias(
                "messages_before"
            ),
            bool_and(outcome != OVERRAN)
            .over(Window.partitionBy(*STREAM_KEYS))
            .alias("is_finished"),
        )
    )


def _select_messages(parsed: DataFrame) -> DataFrame:
    return parsed.filter("outcome IS NULL").drop("start", "stop", "outcome")


def walk_whole(rows: DataFrame, walk: SplitParser) -> DataFrame:
    """Parse each stream as a single split and return its messages."""
    return _select_messages(
        walk(rows.selectExpr("*", "1L AS start", "bigint(NULL) AS stop"))
    )


def parse_in_splits(
    rows: DataFrame, walk: SplitParser, start_pattern: str, leg_bytes: int
) -> DataFrame:
    """Parse streams in splits of about ``leg_bytes`` that begin at matches of ``start_pattern``.

    Returns the same messages as :func:`walk_whole`. ``rows`` are stream chunks; any without a ``position`` go to
    their stream's first split. Streams whose candidates keep failing verification fall back to a single split.
    """
    byte_ranges = scratch_table(_guess_split_starts(rows, start_pattern, leg_bytes))
    results = []
    while (
        len(results) < MAX_ATTEMPTS
        and not byte_ranges.filter("guess IS NOT NULL").isEmpty()
    ):
        parsed = scratch_table(walk(_assign_splits(rows, byte_ranges, leg_bytes)))
        verified_splits = scratch_table(_get_verified_splits(parsed))
        verified_rows = parsed.join(
            verified_splits.filter("is_finished"), [*STREAM_KEYS, "start"]
        )
        renumbered = verified_rows.withColumn(
            "message_number", col("message_number") + col("messages_before")
        )
        results.append(_select_messages(renumbered.select(*parsed.columns)))

        unfinished_streams = (
            verified_splits.filter("NOT is_finished").select(*STREAM_KEYS).distinct()
        )
        rejected_starts = parsed.filter(col("outcome") == OVERRAN).selectExpr(
            *STREAM_KEYS, "stop AS guess", "true AS is_wrong"
        )
        flagged_ranges = byte_ranges.join(
            unfinished_streams, list(STREAM_KEYS), "left_semi"
        ).join(rejected_starts, [*STREAM_KEYS, "guess"], "left")
        byte_ranges = scratch_table(
            flagged_ranges.selectExpr(
                *STREAM_KEYS, "stretch", "if(is_wrong, NULL, guess) AS guess"
            )
        )
        rows = rows.join(unfinished_streams, list(STREAM_KEYS), "left_semi")
    return union_all([*results, walk_whole(rows, walk)])
