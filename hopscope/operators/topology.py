"""Extract switches, ports, links and hosts from topology documents. IDs are assigned per document.

All functions take the output of :func:`hopscope.sources.topology.get_valid_documents` and preserve ``saved_at``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    desc,
    format_string,
    lag,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    substr,
    when,
)

from hopscope.functions.arithmetic import round_half_away
from hopscope.functions.packets import port_label
from hopscope.sources.topology import HOST_PREFIX, SWITCH_PREFIX

DOCUMENT_KEYS = ("topology_file", "saved_at")
PORT_DESCRIPTION = "auto"
# Formats a host number as a MAC address. Numbers above 255 are not truncated and produce an invalid address.
HOST_MAC_FORMAT = "00:00:00:00:00:%02x"


def _entries(
    documents: DataFrame,
    values: Column | str,
    index_column: str,
    value_column: str,
    *extra_columns: str
) -> DataFrame:
    """Explode the array ``values`` into ``value_column``, with each element's 1-based index in ``index_column``.

    For a plain explode, Spark infers a filter on the array size and inlines the whole parse expression into it, which
    would parse every document twice. An outer explode avoids the inferred filter.
    """
    return (
        documents.select(
            *DOCUMENT_KEYS,
            *extra_columns,
            posexplode_outer(values).alias(index_column, value_column),
        )
        .filter(col(index_column).isNotNull())
        .withColumn(index_column, col(index_column).cast("long") + 1)
    )


def _bandwidth() -> Column:
    return round_half_away(col("bw")).cast("int").alias("bandwidth")


def get_latest_document(documents: DataFrame) -> DataFrame:
    """Return the most recently saved document, breaking ties by descending file name."""
    return documents.orderBy(desc("saved_at"), desc("topology_file")).limit(1)


def topology_edges(documents: DataFrame) -> DataFrame:
    """Return one row per raw entry in the link list, regardless of node type."""
    return _entries(documents, "links", "link_index", "link").select(
        *DOCUMENT_KEYS,
        "link_index",
        "link.node1",
        "link.node2",
        col("link.bw").cast("double").alias("bw"),
    )


def topology_switches(documents: DataFrame) -> DataFrame:
    """Return all declared switches, including unlinked ones, numbered in document order."""
    return _entries(documents, "switch_names", "switch_id", "name")


def topology_ports(documents: DataFrame) -> DataFrame:
    """Return one port for each link endpoint on a switch, numbered per switch in link order."""
    document_window = Window.partitionBy("topology_file").orderBy("end")
    switch_window = Window.partitionBy("topology_file", "switch_name").orderBy(
        "port_id"
    )
    return (
        _entries(documents, "nodes", "end", "switch_name", "switch_names")
        .filter(col("switch_name").startswith(SWITCH_PREFIX))
        .withColumn("switch_id", array_position("switch_names", col("switch_name")))
        .withColumn("port_id", row_number().over(document_window).cast("long"))
        .withColumns(
            {
                "port_number": row_number().over(switch_window),
                "description": lit(PORT_DESCRIPTION),
            }
        )
        .select(
            *DOCUMENT_KEYS,
            "port_id",
            "switch_id",
            "switch_name",
            "port_number",
            "description",
        )
    )


def topology_links(documents: DataFrame) -> DataFrame:
    """Return the links between two switches or a switch and a host. Host links use the switch port for both ends."""
    node1_is_switch, node2_is_switch = (
        col(node).startswith(SWITCH_PREFIX) for node in ("node1", "node2")
    )
    link_type = (
        when(node1_is_switch & node2_is_switch, "switch-switch")
        .when(col("node1").startswith(HOST_PREFIX) & node2_is_switch, "host-switch")
        .when(node1_is_switch & col("node2").startswith(HOST_PREFIX), "switch-host")
    )
    document_window = Window.partitionBy("topology_file").orderBy("link_index")
    return (
        topology_edges(documents)
        # Count ports before filtering: links to other node types are dropped but still consume port IDs.
        .withColumn(
            "ports_so_far",
            F.sum(node1_is_switch.cast("int") + node2_is_switch.cast("int")).over(
                document_window
            ),
        )
        .filter(link_type.isNotNull())
        .select(
            *DOCUMENT_KEYS,
            row_number().over(document_window).cast("long").alias("link_id"),
            "link_index",
            "node1",
            "node2",
            link_type.alias("link_type"),
            (
                col("ports_so_far") - (node1_is_switch & node2_is_switch).cast("int")
            ).alias("port1_id"),
            col("ports_so_far").alias("port2_id"),
            _bandwidth(),
        )
    )


def topology_wiring(documents: DataFrame) -> DataFrame:
    """Return each switch port with its ``bandwidth`` and ``peer``: a host, a router, or a port such as ``s2-eth1``."""
    switch_window = Window.partitionBy("topology_file", "switch_name").orderBy(
        "link_index", "side"
    )
    link_window = Window.partitionBy("topology_file", "link_index").orderBy("side")
    is_switch = col("switch_name").startswith(SWITCH_PREFIX)
    return (
        topology_edges(documents)
        .select("*", posexplode(array("node1", "node2")).alias("side", "switch_name"))
        .withColumn("port_number", row_number().over(switch_window))
        .withColumn(
            "label", when(is_switch, port_label()).otherwise(col("switch_name"))
        )
        .withColumn(
            "peer",
            coalesce(lag("label").over(link_window), lead("label").over(link_window)),
        )
        .filter(is_switch)
        .select(*DOCUMENT_KEYS, "switch_name", "port_number", "peer", _bandwidth())
    )


def topology_hosts(documents: DataFrame) -> DataFrame:
    """Return the distinct hosts referenced by links, each with a MAC address derived from its host number."""
    hosts = array_distinct(F.filter("nodes", lambda node: node.startswith(HOST_PREFIX)))
    mac_address = format_string(
        HOST_MAC_FORMAT, substr("name", lit(2)).cast("int")
    ).alias("mac_address")
    return _entries(documents, hosts, "host_id", "name").select(
        *DOCUMENT_KEYS, "name", "host_id", mac_address
    )
