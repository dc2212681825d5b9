"""Map packets onto the network topology: switches, edge ports and link directions.

Each join has a single stored table on its small side, so Spark can estimate its size from the files, broadcast
it below ``spark.sql.autoBroadcastJoinThreshold`` and shuffle it otherwise. This module uses no broadcast hints.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from hopscope.functions.packets import capture_port_id, is_inbound, is_outbound

TRUNK = "switch-switch"

# Measurement point for each link direction: (link type, link direction, port column, capture direction).
# Traffic is measured at the sending port, or at the receiving port when the sender is a host.
MEASUREMENT_POINTS = (
    (TRUNK, "forward", "port1_id", "out"),
    (TRUNK, "reverse", "port2_id", "out"),
    ("host-switch", "forward", "port2_id", "in"),
    ("host-switch", "reverse", "port2_id", "out"),
    ("switch-host", "forward", "port1_id", "out"),
    ("switch-host", "reverse", "port1_id", "in"),
)
# Receiving ports, where switch-to-switch traffic is captured a second time.
ARRIVAL_POINTS = (
    (TRUNK, "forward", "port2_id", "in"),
    (TRUNK, "reverse", "port1_id", "in"),
)
CAPTURE_POINT_KEYS = ("port_id", "capture_direction")
LINK_DIRECTION_KEYS = ("link_id", "link_direction")


def join_switch_ports(
    df: DataFrame, ports: DataFrame, switches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``port_number`` and ``switch_name`` by ``port_id``. Unmatched rows are dropped unless ``how="left"``."""
    return (
        df.join(
            ports.select(col("id").alias("port_id"), "switch_id", "port_number"),
            "port_id",
            how,
        )
        .join(
            switches.select(
                col("id").alias("switch_id"), col("name").alias("switch_name")
            ),
            "switch_id",
            how,
        )
        .drop("switch_id")
    )


def get_named_ports(ports: DataFrame, switches: DataFrame) -> DataFrame:
    """Return ``port_id``, ``switch_name`` and ``port_number`` for each port on a known switch."""
    switch_names = switches.select(
        col("id").alias("switch_id"), col("name").alias("switch_name")
    )
    return ports.join(switch_names, "switch_id").select(
        col("id").alias("port_id"), "switch_name", "port_number"
    )


def get_outbound_packets(
    packets: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Return outbound packets from known switches, with ``port_id``, ``port_number`` and ``switch_name``."""
    return join_switch_ports(
        packets.filter(is_outbound()).withColumn("port_id", col("src_port_id")),
        ports,
        switches,
    )


def filter_trunk_links(links: DataFrame) -> DataFrame:
    """Return the switch-to-switch links."""
    return links.filter(col("link_type") == TRUNK)


def get_distinct_trunks(links: DataFrame) -> DataFrame:
    """Deduplicate switch-to-switch links by unordered port pair, keeping the lowest id."""
    port_pair_window = Window.partitionBy(
        least("port1_id", "port2_id"), greatest("port1_id", "port2_id")
    )
    return (
        filter_trunk_links(links)
        .withColumn("first_id", F.min("id").over(port_pair_window))
        .filter("id = first_id")
        .drop("first_id")
    )


def explode_link_ports(links: DataFrame) -> DataFrame:
    """Explode each link into two rows, one per ``port_id``."""
    return links.withColumn("port_id", explode(array("port1_id", "port2_id")))


def at_edge(packets: DataFrame, ports: DataFrame, links: DataFrame) -> DataFrame:
    """Return packets captured at an edge port (a known, non-trunk port), with that ``port_id``."""
    edge_ports = ports.select(col("id").alias("port_id")).join(
        explode_link_ports(filter_trunk_links(links)), "port_id", "left_anti"
    )
    return packets.withColumn("port_id", capture_port_id()).join(
        edge_ports, "port_id", "left_semi"
    )


def filter_ingress_packets(
    packets: DataFrame, ports: DataFrame, links: DataFrame
) -> DataFrame:
    """Return packets captured at network ingress, so each is counted once however many hops captured it."""
    return at_edge(packets.filter(is_inbound()), ports, links)


def explode_link_directions(
    links: DataFrame, points: tuple[tuple[str, str, str, str], ...] = MEASUREMENT_POINTS
) -> DataFrame:
    """Return one row per link direction with its ``bandwidth`` and capture point (``port_id``, ``capture_direction``)."""

    def build_point_struct(
        link_type: str, link_direction: str, port_column: str, capture_direction: str
    ) -> Column:
        return struct(
            (col("link_type") == link_type).alias("applies"),
            lit(link_direction).alias("link_direction"),
            col(port_column).alias("port_id"),
            lit(capture_direction).alias("capture_direction"),
        )

    candidates = inline(array(*(build_point_struct(*point) for point in points)))
    return (
        links.select(col("id").alias("link_id"), "bandwidth", candidates)
        .filter("applies")
        .drop("applies")
    )


def resolve_link_endpoints(
    links: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Resolve both endpoints of each link to a switch name and port number, or null if unknown.

    A host link stores its switch port at both endpoints, so both resolve to the switch until
    :func:`hopscope.operators.wiring.with_host_names` is applied.
    """
    resolved = links.select(
        col("id").alias("link_id"), "link_type", "port1_id", "port2_id"
    )
    for end in (1, 2):
        resolved = (
            join_switch_ports(
                resolved.withColumnRenamed(f"port{end}_id", "port_id"),
                ports,
                switches,
                "left",
            )
            .withColumnsRenamed(
                {"switch_name": f"endpoint{end}", "port_number": f"port_number{end}"}
            )
            .drop("port_id")
        )
    return resolved.select(
        "link_id", "link_type", "endpoint1", "port_number1", "endpoint2", "port_number2"
    )
