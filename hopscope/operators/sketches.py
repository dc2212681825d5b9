"""Approximate traffic statistics from bounded-size sketches and packet samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    xxhash64,
)

from hopscope.functions.packets import in_flow, port_label, volume_aggregates
from hopscope.operators.network import get_outbound_packets
from hopscope.schemas import FLOW_KEY

PERCENTILES = (25, 50, 75, 90, 99)
FILTER_STAGES = 3
COUNTER_BITS = 14


def flow_sketches(
    packets: DataFrame, ports: DataFrame, switches: DataFrame, precision: int = 13
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each port's outbound flows. The default uses 4 KB with about 1% error."""
    return (
        get_outbound_packets(packets.filter(in_flow()), ports, switches)
        .groupBy("switch_name", "port_number")
        .agg(hll_sketch_agg(xxhash64(*FLOW_KEY), precision).alias("sketch"))
    )


def estimate_distinct_flows(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flows per port, per switch and overall. The input may combine sketches from several periods."""
    rollup_level = grouping("switch_name") + grouping("port_label")
    return (
        sketches.withColumn("port_label", port_label())
        .rollup("switch_name", "port_label")
        .agg(
            lit(["port", "switch", "network"])[rollup_level.cast("int")].alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("flow_estimate"),
        )
        .select(
            "level",
            coalesce("port_label", "switch_name", lit("*")).alias("label"),
            "flow_estimate",
        )
    )


def approx_size_quantiles(
    packets: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate frame and payload size percentiles per direction and protocol. Rank error is about 1/``accuracy``."""
    group_keys = ["capture_direction", "protocol"]
    quantiles = percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        packets.unpivot(
            group_keys, ["total_length", "payload_length"], "measure", "size"
        )
        .filter(col("size").isNotNull())
        .groupBy(*group_keys, "measure")
        .agg(count("*").alias("value_count"), quantiles.alias("size_bytes"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            *group_keys,
            "measure",
            "value_count",
            inline(arrays_zip("percentile", "size_bytes")),
        )
        .select(*group_keys, "measure", "percentile", "value_count", "size_bytes")
    )


def approx_heavy_flows(packets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter flows carrying at least ``min_share`` of all bytes, without aggregating every flow.

    A multistage filter (Estan and Varghese, 2002) hashes each packet to one counter in each fixed-size stage. A heavy
    hitter reaches the threshold in every stage, which few other flows do; only those candidates are then aggregated.
    """
    hashed_packets = packets.filter(in_flow() & (col("total_length") > 0)).select(
        *FLOW_KEY, "total_length", xxhash64(*FLOW_KEY).alias("flow_hash")
    )
    counter_ids = [
        pmod(shiftright("flow_hash", stage * COUNTER_BITS), lit(2**COUNTER_BITS))
        + stage * 2**COUNTER_BITS
        for stage in range(FILTER_STAGES)
    ]
    # The tolerance prevents floating-point error from dropping a flow that is exactly at the threshold.
    threshold = (
        F.sum("bytes").over(Window.partitionBy())
        / FILTER_STAGES
        * min_share
        * (1 - 1e-12)
    )
    # The unpartitioned window and the broadcast are both bounded by FILTER_STAGES * 2**COUNTER_BITS rows.
    heavy_counters = broadcast(
        hashed_packets.select(
            explode(array(*counter_ids)).alias("counter"), "total_length"
        )
        .groupBy("counter")
        .agg(F.sum("total_length").alias("bytes"))
        .withColumn("threshold", threshold)
        .filter(col("bytes") >= col("threshold"))
    )
    candidates = hashed_packets.join(
        heavy_counters, counter_ids[0] == col("counter")
    ).drop("counter", "bytes")
    for counter_id in counter_ids[1:]:
        candidates = candidates.join(
            heavy_counters.select("counter"), counter_id == col("counter"), "left_semi"
        )
    return (
        candidates.groupBy(*FLOW_KEY, "threshold")
        .agg(F.sum("total_length").alias("bytes_estimate"))
        .filter(col("bytes_estimate") >= col("threshold"))
        .drop("threshold")
    )


def sample_packets(
    packets: DataFrame, sampling_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Sample packets with probability 1/``sampling_factor``, hashing ``id`` so file layout does not affect the result."""
    return packets.filter(pmod(xxhash64(lit(seed), "id"), lit(sampling_factor)) == 0)


def estimate_switch_traffic(
    sample: DataFrame, ports: DataFrame, switches: DataFrame, sampling_factor: int = 100
) -> DataFrame:
    """Estimate outbound packets and bytes per switch from :func:`sample_packets` with the same ``sampling_factor``."""
    sample_totals = (
        get_outbound_packets(sample, ports, switches)
        .groupBy("switch_name")
        .agg(*volume_aggregates())
    )
    return (
        switches.select(col("name").alias("switch_name"))
        .join(sample_totals, "switch_name", "left")
        .fillna(0)
        .select(
            "switch_name",
            col("packet_count").alias("sampled_count"),
            (col("packet_count") * sampling_factor).alias("packet_estimate"),
            (col("total_bytes") * sampling_factor).alias("bytes_estimate"),
        )
    )
