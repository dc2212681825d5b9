"""Queries that extract tables from topology documents and merge them into the stored network."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopscope.ingest import network
from hopscope.operators import topology, wiring
from hopscope.plans.lineage import checkpoint_df, fresh_path
from hopscope.sources.store import Store
from hopscope.sources.tables import read_archived_documents, read_table, read_tables
from hopscope.sources.topology import get_valid_documents


def topology_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each valid document, including the router links excluded from its link table."""
    return topology.topology_edges(
        get_valid_documents(read_archived_documents(spark, data_dir))
    ).drop("saved_at")


def topology_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the switches of each valid document."""
    return topology.topology_switches(
        get_valid_documents(read_archived_documents(spark, data_dir))
    ).drop("saved_at")


def topology_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the switch ports of each valid document, numbered in link order."""
    return topology.topology_ports(
        get_valid_documents(read_archived_documents(spark, data_dir))
    ).drop("saved_at")


def topology_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links of each valid document with their types, capacities and node names."""
    return topology.topology_links(
        get_valid_documents(read_archived_documents(spark, data_dir))
    ).drop("saved_at")


def topology_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts of each valid document with their MAC addresses."""
    return topology.topology_hosts(
        get_valid_documents(read_archived_documents(spark, data_dir))
    ).drop("saved_at")


def topology_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-port differences between the latest valid document and the stored network."""
    latest_wiring = wiring.get_latest_wiring(read_archived_documents(spark, data_dir))
    return wiring.topology_drift(
        latest_wiring, *read_tables(spark, data_dir, "links", "ports", "switches")
    )


def merge_topology(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all valid documents into a copy of the stored network and return the resulting inventory."""
    read_source_table = partial(read_table, spark, data_dir)
    store = Store(spark, output or fresh_path(spark, "store"))
    network.import_network(store, read_source_table)
    network.merge_topology(
        store,
        checkpoint_df(get_valid_documents(read_archived_documents(spark, data_dir))),
    )
    return network.summarize_merge(
        network.build_network_inventory(read_source_table),
        network.build_network_inventory(store.table),
    )
