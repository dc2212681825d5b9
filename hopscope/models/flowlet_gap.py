"""Learn the flowlet gap threshold that separates intra-burst from inter-burst packet gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, struct

from hopscope.functions.arithmetic import floor_div
from hopscope.operators.flowlets import SWITCH_FLOW_KEYS, get_forwarded_packets
from hopscope.plans.lineage import checkpoint_df
from hopscope.plans.matching import SLICE_US
from hopscope.plans.ordered import HISTOGRAM_SLICE_WIDTH, with_lag, with_running_sums


def learn_flowlet_gap(
    packets: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Find each switch's flowlet gap threshold by applying Otsu's method to its log inter-packet gaps.

    Running sums over the gap histogram score every candidate threshold. Maximising the between-class variance also
    minimises the within-class variance. Switches with fewer than two distinct positive gaps are omitted.
    """
    packet_times = get_forwarded_packets(packets, ports, switches).select(
        *SWITCH_FLOW_KEYS, "us"
    )
    gap = col("gap_us")
    histogram = checkpoint_df(
        with_lag(
            packet_times,
            SWITCH_FLOW_KEYS,
            ["us"],
            floor_div(col("us"), SLICE_US),
            "us",
            "previous_us",
        )
        .withColumn("gap_us", col("us") - col("previous_us"))
        .filter(gap > 0)
        .groupBy("switch_name", "gap_us")
        .count()
    )
    sum_exprs = {"gaps": col("count"), "logs": col("count") * log(gap)}
    n_short = col("gaps_so_far")
    n_long = col("gaps_overall") - col("gaps_so_far")
    mean_diff = (col("logs_overall") - col("logs_so_far")) / n_long - col(
        "logs_so_far"
    ) / n_short
    sort_key = struct(
        (-mean_diff * mean_diff * n_short * n_long).alias("rank"),
        gap,
        n_short.alias("short_count"),
    )
    return (
        with_running_sums(
            histogram,
            ["switch_name"],
            ["gap_us"],
            floor_div(gap, HISTOGRAM_SLICE_WIDTH),
            sum_exprs,
        )
        .filter(n_long > 0)
        .groupBy("switch_name")
        .agg(F.max("gaps_overall").alias("gap_count"), F.min(sort_key).alias("best"))
        .select("switch_name", "gap_count", "best.gap_us", "best.short_count")
    )
