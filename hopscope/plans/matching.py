"""Match rows within each key by timestamp (column ``us``), without materializing a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from hopscope.functions.arithmetic import floor_div
from hopscope.plans.ordered import (
    SLICE_COLUMN,
    assign_overlapping_slices,
    with_running_sums,
)

SLICE_US = 250_000
NUM_FINE_SLICES = 512


def _assign_fine_slices(
    df: DataFrame, keys: Sequence[str], tolerance_us: int, slice_us: int
) -> DataFrame:
    """Deduplicate rows, recording their count in ``weight``, and assign each to its time slice.

    The first and last event of each slice are replicated to the other slices within ``tolerance_us``.
    """
    weighted_df = df.groupBy(*df.columns).agg(count("*").alias("weight"))
    sliced_df = weighted_df.withColumn(SLICE_COLUMN, floor_div(col("us"), slice_us))
    boundary_events_df = (
        df.filter("is_event")
        .groupBy(*keys, floor_div(col("us"), slice_us))
        .agg(array(F.min("us"), F.max("us")).alias("times"))
        .select(*keys, explode("times").alias("us"), lit(True).alias("is_event"))
    )
    replicated_df = assign_overlapping_slices(
        boundary_events_df, "us", slice_us, ahead=tolerance_us, behind=tolerance_us
    )
    return sliced_df.unionByName(replicated_df, allowMissingColumns=True)


def with_nearest_events(
    df: DataFrame,
    keys: Sequence[str],
    tolerance_us: int,
    slice_us: int,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Run a bidirectional as-of join between event rows (``is_event``) and non-event rows.

    Returns the non-event rows with ``earlier_us`` and ``later_us``: the timestamps of the key's nearest event at or
    before, and at or after the row. Each is null if no event lies within ``tolerance_us`` in that direction. To
    mitigate skew, keys matching ``is_hot_key`` use much finer slices and are deduplicated. Each output row
    represents ``weight`` identical input rows.
    """
    overlap_us = when(col("is_event"), tolerance_us).otherwise(0)
    regular_df = (df if is_hot_key is None else df.filter(~is_hot_key)).withColumn(
        "weight", lit(1)
    )
    sliced_df = assign_overlapping_slices(
        regular_df, "us", slice_us, ahead=overlap_us, behind=overlap_us
    )
    if is_hot_key is not None:
        sliced_df = sliced_df.unionByName(
            _assign_fine_slices(
                df.filter(is_hot_key),
                keys,
                tolerance_us,
                1 + slice_us // NUM_FINE_SLICES,
            )
        )
    event_us = when(col("is_event"), col("us"))
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    nearest_cols = {
        "earlier_us": F.max(event_us).over(slice_window.orderBy("us")),
        "later_us": F.min(event_us).over(slice_window.orderBy(desc("us"))),
    }
    return (
        sliced_df.withColumns(nearest_cols)
        .filter("NOT is_event")
        .withColumns(
            {
                name: when(F.abs(col(name) - col("us")) <= tolerance_us, col(name))
                for name in nearest_cols
            }
        )
        .drop(SLICE_COLUMN, "is_copy", "is_event")
    )


def match_first_request_and_reply(
    df: DataFrame, keys: Sequence[str], details: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``request`` and the first ``reply`` at or after it, per key with a request (``is_request``).

    Both are timestamps or, if ``details`` is given, structs of ``us`` and those columns, which also act as
    tie-breakers. Rows are pre-aggregated per microsecond, then per time slice, before the final per-key aggregation.
    """

    def get_timestamp(col_name: str) -> Column:
        return col(col_name)["us"] if details else col(col_name)

    # Structs force a sort-based aggregation in Spark; numeric columns do not.
    message = struct("us", *details) if details else col("us")
    per_timestamp_df = df.groupBy("us", *keys).agg(
        F.min(when(col("is_request"), message)).alias("request"),
        F.min(when(~col("is_request"), message)).alias("reply"),
    )
    first_request = F.min("request").alias("request")
    eligible_reply = when(get_timestamp("reply") >= col("asked_us"), col("reply"))
    per_slice_df = (
        per_timestamp_df.withColumn(SLICE_COLUMN, floor_div(col("us"), SLICE_US))
        .withColumn(
            "asked_us",
            F.min(get_timestamp("request")).over(
                Window.partitionBy(*keys, SLICE_COLUMN)
            ),
        )
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            first_request,
            F.min("reply").alias("reply"),
            F.min(eligible_reply).alias("reply_within_slice"),
        )
    )
    return (
        per_slice_df.withColumn(
            "asked_us", F.min(get_timestamp("request")).over(Window.partitionBy(*keys))
        )
        .filter(col("asked_us").isNotNull())
        .groupBy(*keys)
        .agg(
            first_request,
            F.min(coalesce(eligible_reply, "reply_within_slice")).alias("reply"),
        )
    )


def pair_sent_and_received(
    df: DataFrame, keys: Sequence[str], is_hot_key: Column | None = None
) -> DataFrame:
    """Pair each key's n-th sent row (``is_sent``) with its n-th received row, as ``sent_us`` and ``received_us``.

    Unmatched rows are returned with the other timestamp null. Keys matching ``is_hot_key`` are numbered slice by
    slice to mitigate skew; all other keys need a single shuffle.
    """
    is_sent = col("is_sent")

    def pair_by_row_number(numbered_df: DataFrame) -> DataFrame:
        return numbered_df.groupBy(*keys, "rows_so_far").agg(
            F.max(when(is_sent, col("us"))).alias("sent_us"),
            F.max(when(~is_sent, col("us"))).alias("received_us"),
        )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy("us")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    direction_row_number = when(
        is_sent, count_if(is_sent).over(running_window)
    ).otherwise(count_if(~is_sent).over(running_window))
    regular_df = df if is_hot_key is None else df.filter(~is_hot_key)
    pairs_df = pair_by_row_number(
        regular_df.withColumn("rows_so_far", direction_row_number)
    )
    if is_hot_key is not None:
        time_slice = floor_div(col("us"), SLICE_US)
        numbered_df = with_running_sums(
            df.filter(is_hot_key),
            [*keys, "is_sent"],
            ["us"],
            time_slice,
            {"rows": lit(1)},
        )
        pairs_df = pairs_df.unionByName(pair_by_row_number(numbered_df))
    return pairs_df.drop("rows_so_far")
