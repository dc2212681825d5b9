"""Compare the stored network with a topology document, which has details that the stored tables lack.

``wiring`` always lists the ports of a single document, as returned by :func:`get_latest_wiring`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, when

from hopscope.functions.packets import port_label
from hopscope.operators.network import TRUNK, explode_link_ports, get_named_ports
from hopscope.operators.topology import get_latest_document, topology_wiring
from hopscope.sources.topology import HOST_PREFIX, SWITCH_PREFIX, get_valid_documents

PORT_KEYS = ("switch_name", "port_number")
# Placeholder peer for stored host links, which do not identify the host.
HOST_PLACEHOLDER = "host"
HOST_END_BY_LINK_TYPE = {"host-switch": 1, "switch-host": 2}


def get_latest_wiring(documents: DataFrame) -> DataFrame:
    """Return each switch port's peer according to the latest valid document in the unparsed ``documents``."""
    return topology_wiring(get_latest_document(get_valid_documents(documents)))


def with_host_names(endpoints: DataFrame, wiring: DataFrame) -> DataFrame:
    """Set each host endpoint's name from ``wiring`` (null if it lists no host there) and set its port to null."""
    hosts = wiring.filter(col("peer").startswith(HOST_PREFIX)).select(
        *PORT_KEYS, "peer"
    )
    enriched = endpoints.join(
        hosts.toDF("endpoint1", "port_number1", "host"),
        ["endpoint1", "port_number1"],
        "left",
    )
    for link_type, end in HOST_END_BY_LINK_TYPE.items():
        is_host = col("link_type") == link_type
        name_col = f"endpoint{end}"
        port_col = f"port_number{end}"
        enriched = enriched.withColumns(
            {
                name_col: when(is_host, col("host")).otherwise(col(name_col)),
                port_col: when(~is_host, col(port_col)),
            }
        )
    return enriched.select(*endpoints.columns)


def _get_stored_wiring(
    links: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Return each port of a known switch with the ``stored_peer`` and ``stored_bandwidth`` of its lowest-id link."""
    named_ports = get_named_ports(ports, switches)
    peer_port = when(col("port_id") == col("port1_id"), col("port2_id")).otherwise(
        col("port1_id")
    )
    link_type = col("link_type")
    peer = when(link_type == TRUNK, col("far_label")).when(
        link_type.isin(*HOST_END_BY_LINK_TYPE), HOST_PLACEHOLDER
    )
    first_links = (
        explode_link_ports(links)
        .withColumn("far_port", peer_port)
        .join(
            named_ports.select("port_id", port_label()).toDF("far_port", "far_label"),
            "far_port",
            "left",
        )
        .groupBy("port_id")
        .agg(
            min_by(peer, "id").alias("stored_peer"),
            min_by("bandwidth", "id").alias("stored_bandwidth"),
        )
    )
    return named_ports.join(first_links, "port_id", "left")


def topology_drift(
    wiring: DataFrame, links: DataFrame, ports: DataFrame, switches: DataFrame
) -> DataFrame:
    """Return every stored or described port with its ``change``: added, removed, rewired, rerated or none.

    A merge never updates a stored link, so after a rebuild the link reports attribute a rewired port's traffic to its
    old neighbour and measure a rerated port against its old bandwidth. This function identifies those ports.
    """
    described_peer = col("described_peer")
    stored_peer = col("stored_peer")
    # The link table stores no host names and has no rows for router-facing ports.
    expected_peer = when(described_peer.startswith(SWITCH_PREFIX), described_peer).when(
        described_peer.startswith(HOST_PREFIX), HOST_PLACEHOLDER
    )
    same_bandwidth = col("stored_bandwidth").eqNullSafe(col("described_bandwidth"))
    change = (
        when(col("port_id").isNull(), "added")
        .when(described_peer.isNull(), "removed")
        .when(~stored_peer.eqNullSafe(expected_peer), "rewired")
        .when(stored_peer.isNotNull() & ~same_bandwidth, "rerated")
        .otherwise("none")
    )
    described = wiring.select(*PORT_KEYS, "peer", "bandwidth").toDF(
        *PORT_KEYS, "described_peer", "described_bandwidth"
    )
    compared_cols = [
        "stored_peer",
        "described_peer",
        "stored_bandwidth",
        "described_bandwidth",
    ]
    joined = _get_stored_wiring(links, ports, switches).join(
        described, list(PORT_KEYS), "full"
    )
    return joined.select(*PORT_KEYS, change.alias("change"), *compared_cols)
