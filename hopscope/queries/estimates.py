"""Approximate queries and ML models. Their tests check error bounds instead of comparing rows."""

from pyspark.sql import DataFrame, SparkSession

from hopscope.models import (
    elephants,
    flow_classes,
    flowlet_gap,
    load_forecast,
    sender_clusters,
)
from hopscope.operators import sketches
from hopscope.plans.lineage import fresh_path, write_table
from hopscope.queries.shared_sql import FLOW_KEY, HAS_FLOW_KEY
from hopscope.sources.tables import read_table, read_tables


def approx_flow_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-port flow sketches and use them to estimate distinct flows per port, per switch and overall."""
    port_sketches = sketches.flow_sketches(
        *read_tables(spark, data_dir, "packets", "ports", "switches")
    )
    return sketches.estimate_distinct_flows(
        write_table(port_sketches, output or fresh_path(spark, "flow-sketches"))
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frame and payload size quantiles per direction and protocol."""
    return sketches.approx_size_quantiles(read_table(spark, data_dir, "packets"))


def approx_heavy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: flows that carry at least 0.2% of all bytes."""
    return sketches.approx_heavy_flows(read_table(spark, data_dir, "packets"))


HEAVY_FLOWS_SQL = f"""
SELECT {FLOW_KEY}, sum(total_length)::BIGINT AS bytes_estimate
FROM packets WHERE {HAS_FLOW_KEY} AND total_length > 0 GROUP BY {FLOW_KEY}
QUALIFY 500 * sum(total_length) >= sum(sum(total_length)) OVER ()
"""


def sampled_switch_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None, one_in: int = 100
) -> DataFrame:
    """Write a packet sample (1 in 100 by default) and use it to estimate each switch's outbound traffic."""
    packets, ports, switches = read_tables(
        spark, data_dir, "packets", "ports", "switches"
    )
    sample = write_table(
        sketches.sample_packets(packets, one_in),
        output or fresh_path(spark, "packet-sample"),
    )
    return sketches.estimate_switch_traffic(sample, ports, switches, one_in)


def classify_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an application classifier on the labelled flows, save the model, and predict a class for every flow."""
    tables = read_tables(spark, data_dir, "packets", "flow_labels")
    return flow_classes.classify_flows(
        *tables, output or fresh_path(spark, "flow-class-model")
    )


def predict_elephant_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an elephant flow classifier on each flow's first five packets, save the model, and score every flow."""
    tables = read_tables(spark, data_dir, "packets", "ports", "links")
    return elephants.predict_elephant_flows(
        *tables, output or fresh_path(spark, "elephant-model")
    )


def cluster_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source addresses into five clusters by traffic behaviour."""
    return sender_clusters.cluster_senders(read_table(spark, data_dir, "packets"))


def forecast_switch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each switch's outbound bytes for the next five seconds."""
    return load_forecast.forecast_switch_load(
        *read_tables(spark, data_dir, "packets", "ports", "switches")
    )


def learn_flowlet_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best flowlet gap threshold for each switch's traffic."""
    return flowlet_gap.learn_flowlet_gap(
        *read_tables(spark, data_dir, "packets", "ports", "switches")
    )
