"""Address-level traffic analyses: location, traffic matrix, sender surges, connected components and PageRank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct

from hopscope.functions.arithmetic import floor_div
from hopscope.functions.packets import (
    MICROS_PER_SECOND,
    in_flow,
    to_microseconds,
    volume_rollup_aggregates,
    volume_aggregates,
)
from hopscope.operators.integrity import deduplicate_frames
from hopscope.operators.network import filter_ingress_packets, join_switch_ports
from hopscope.plans.crowding import lookup_join
from hopscope.plans.graphs import connected_components, page_rank
from hopscope.plans.lineage import checkpoint_df, checkpoint_and_count
from hopscope.schemas import FLOW_KEY

UNKNOWN_SWITCH = "?"


def _entries(
    packets: DataFrame,
    ports: DataFrame,
    switches: DataFrame,
    links: DataFrame,
    *keys: str
) -> DataFrame:
    """Aggregate ingress traffic volume by switch port and the given grouping keys."""
    totals = (
        filter_ingress_packets(deduplicate_frames(packets), ports, links)
        .groupBy("port_id", *keys)
        .agg(*volume_aggregates())
    )
    return join_switch_ports(totals, ports, switches)


def _get_busiest_port_per_sender(port_totals: DataFrame) -> DataFrame:
    """Return the port with the most packets for each sender. Expects one row per ``src_ip`` and port."""
    sort_key = struct(
        (-col("packet_count")).alias("rank"),
        "switch_name",
        "port_number",
        "packet_count",
    )
    return (
        port_totals.groupBy(col("src_ip").alias("address"))
        .agg(F.min(sort_key).alias("home"), F.count("*").alias("port_count"))
        .select(
            "address",
            "home.switch_name",
            "home.port_number",
            "home.packet_count",
            "port_count",
        )
    )


def locate_addresses(
    packets: DataFrame, ports: DataFrame, switches: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each address's busiest ingress port by packet count, and its number of ingress ports."""
    return _get_busiest_port_per_sender(
        _entries(packets, ports, switches, links, "src_ip")
    )


def compute_traffic_matrix(
    packets: DataFrame, ports: DataFrame, switches: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate traffic by ingress switch and destination switch, using ``?`` if the latter is unknown."""
    ingress = checkpoint_df(
        _entries(packets, ports, switches, links, "src_ip", "dst_ip")
    )
    locations = _get_busiest_port_per_sender(
        ingress.groupBy("src_ip", "switch_name", "port_number").agg(
            *volume_rollup_aggregates()
        )
    )
    # Pre-aggregate by destination to avoid join skew: even a flooded address has only one row per switch.
    return (
        ingress.groupBy(
            col("switch_name").alias("src_switch"), col("dst_ip").alias("address")
        )
        .agg(*volume_rollup_aggregates(), count_distinct("src_ip").alias("senders"))
        .join(locations.select("address", "switch_name"), "address", "left")
        .groupBy(
            "src_switch",
            coalesce("switch_name", lit(UNKNOWN_SWITCH)).alias("dst_switch"),
        )
        .agg(*volume_rollup_aggregates(), F.sum("senders").alias("address_pairs"))
    )


def detect_sender_surges(
    packets: DataFrame,
    history_seconds: int = 60,
    min_senders: int = 10,
    factor: float = 5,
) -> DataFrame:
    """Count distinct senders per destination and second, and flag surges.

    A surge is a count that reaches both ``min_senders`` and ``factor`` times the mean over the preceding
    ``history_seconds``.
    """
    history_window = (
        Window.partitionBy("dst_ip")
        .orderBy("bucket_start")
        .rangeBetween(-history_seconds, -1)
    )
    senders = col("sender_count")
    trailing_sum = coalesce(F.sum("sender_count").over(history_window), lit(0))
    return (
        packets.groupBy(
            "dst_ip",
            floor_div(to_microseconds(), MICROS_PER_SECOND).alias("bucket_start"),
        )
        .agg(count_distinct("src_ip").alias("sender_count"))
        .withColumn("baseline", trailing_sum / history_seconds)
        .withColumn(
            "is_surge",
            (senders >= min_senders)
            & (senders * history_seconds >= trailing_sum * factor),
        )
    )


def find_address_components(packets: DataFrame) -> DataFrame:
    """Find the connected components of addresses linked by flows, labelling each with its smallest address."""
    edges = packets.filter(in_flow()).select(
        col("src_ip").alias("node"), col("dst_ip").alias("neighbour")
    )
    members, count = checkpoint_and_count(connected_components(edges))
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    labelled = lookup_join(members, components, "leader", count, spread_by="node")
    return labelled.select(col("node").alias("address"), "component", "component_size")


def compute_address_pagerank(
    packets: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over addresses, weighting each edge by its distinct flow count. Scores sum to 1."""
    edges = (
        packets.filter(in_flow() & (col("src_ip") != col("dst_ip")))
        .select(*FLOW_KEY)
        .distinct()
        .groupBy(col("src_ip").alias("node"), col("dst_ip").alias("neighbour"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "address")
