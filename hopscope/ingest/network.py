"""Load topology documents into tables, either kept separate in a catalogue or merged into a store's network."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    element_at,
    lit,
    sort_array,
    struct,
    unix_date,
)

from hopscope.functions.packets import port_label
from hopscope.operators.network import get_named_ports
from hopscope.operators.topology import (
    topology_hosts,
    topology_links,
    topology_ports,
    topology_switches,
)
from hopscope.plans.lineage import checkpoint_df, checkpoint_and_count, write_table
from hopscope.plans.ordered import with_running_sums
from hopscope.plans.shaping import conform_to_schema, run_concurrently, union_all
from hopscope.schemas import INT, LONG, NETWORK_TABLE_SCHEMAS, TEXT, build_schema
from hopscope.sources.store import Store
from hopscope.sources.topology import parse_documents

CATALOGUE_TABLES = {
    "switches": (topology_switches, "switch_count"),
    "ports": (topology_ports, "port_count"),
    "links": (topology_links, "link_count"),
    "hosts": (topology_hosts, "host_count"),
}
# Foreign key columns that reference each table's ids. A new row must not reuse an id that is still referenced.
FOREIGN_KEY_REFERENCES = {
    "switches": [("ports", "switch_id")],
    "ports": [("links", "port1_id"), ("links", "port2_id")],
}
INVENTORY_SCHEMA = build_schema(
    entity=TEXT,
    natural_key=TEXT,
    id=LONG,
    link_type=TEXT,
    bandwidth=INT,
    mac_address=TEXT,
)


def catalogue_topologies(documents: DataFrame, output: str) -> DataFrame:
    """Validate documents and write the four catalogue tables and an ``invalid`` table to a new folder ``output``.

    Returns each document's status and its row count in each catalogue table. Only valid documents are catalogued.
    """
    parsed = checkpoint_df(parse_documents(documents))
    is_valid = col("status") == "valid"
    statuses = parsed.select("topology_file", "status")

    def write_catalogue_table(name: str) -> DataFrame:
        build_table, _ = CATALOGUE_TABLES[name]
        written = write_table(build_table(parsed.filter(is_valid)), f"{output}/{name}")
        return written.select("topology_file", lit(name).alias("table"))

    *tables, _ = run_concurrently(
        documents.sparkSession,
        *(partial(write_catalogue_table, name) for name in CATALOGUE_TABLES),
        partial(write_table, statuses.filter(~is_valid), f"{output}/invalid"),
    )
    counts = (
        count_if(col("table") == name).alias(column)
        for name, (_, column) in CATALOGUE_TABLES.items()
    )
    return statuses.join(
        union_all(tables).groupBy("topology_file").agg(*counts), "topology_file", "left"
    ).fillna(0)


def import_network(
    store: Store,
    read_table: Callable[[str], DataFrame],
    table_names: Iterable[str] = NETWORK_TABLE_SCHEMAS,
) -> None:
    """Initialize a store with network tables copied from ``read_table``, skipping any that are already populated."""
    store = store.snapshot()
    missing_tables = [
        name
        for name in table_names
        if not store.has_table(name) or store.table(name).isEmpty()
    ]
    run_concurrently(
        store.spark,
        *(partial(store.append, name, read_table(name)) for name in missing_tables),
    )


def _insert_missing_rows(
    store: Store,
    table_name: str,
    incoming: DataFrame,
    keys: Sequence[str],
    position_col: str,
) -> None:
    """Append the earliest incoming row for each key missing from the table, with consecutive ids in document order."""
    store, order_cols = store.snapshot(), ["saved_at", "topology_file", position_col]
    value_cols = [
        column
        for column in NETWORK_TABLE_SCHEMAS[table_name].names
        if column in incoming.columns and column not in keys
    ]
    new_rows, new_row_count = checkpoint_and_count(
        incoming.join(store.table(table_name), list(keys), "left_anti")
        .groupBy(*keys)
        .agg(F.min(struct(*order_cols, *value_cols)).alias("first"))
        .select(*keys, "first.*")
    )
    if not new_row_count and store.has_table(table_name):
        return
    id_columns = [(table_name, "id"), *FOREIGN_KEY_REFERENCES.get(table_name, [])]
    used_ids = union_all(
        [
            store.table(table).select(col(column).alias("id"))
            for table, column in id_columns
        ]
    )
    max_id = used_ids.agg(coalesce(F.max("id"), lit(0))).scalar()
    # Bucket the running counts by day and number rows per document to avoid a single-partition window.
    rows_per_document = new_rows.groupBy("saved_at", "topology_file").count()
    day = unix_date(col("saved_at").cast("date"))
    id_offsets = with_running_sums(
        rows_per_document, [], order_cols[:2], day, {"rows": col("count")}
    ).select("topology_file", (max_id + col("rows_so_far") - col("count")).alias("id"))
    row_number = F.row_number().over(
        Window.partitionBy("topology_file").orderBy(position_col)
    )
    store.append(
        table_name,
        new_rows.join(id_offsets, "topology_file").withColumn(
            "id", col("id") + row_number
        ),
    )


def _merge_switches_ports_links(store: Store, documents: DataFrame) -> None:
    """Merge switches, then ports, then links, so that foreign keys reference ids that are already written."""
    _insert_missing_rows(
        store, "switches", topology_switches(documents), ["name"], "switch_id"
    )

    switch_ids = (
        store.table("switches")
        .groupBy(col("name").alias("switch_name"))
        .agg(F.min("id").alias("switch_id"))
    )
    ports = topology_ports(documents).drop("switch_id").join(switch_ids, "switch_name")
    port_key = ["switch_id", "port_number"]
    _insert_missing_rows(store, "ports", ports, port_key, "port_id")

    merged_ids = (
        ports.join(
            store.table("ports").groupBy(*port_key).agg(F.min("id").alias("merged_id")),
            port_key,
        )
        .groupBy("topology_file")
        .agg(
            sort_array(collect_list(struct("port_id", "merged_id"))).merged_id.alias(
                "merged_ids"
            )
        )
    )
    link_key = ["port1_id", "port2_id"]
    links = topology_links(documents).join(merged_ids, "topology_file")
    links = links.withColumns(
        {
            port_col: element_at("merged_ids", col(port_col).cast("int"))
            for port_col in link_key
        }
    )
    _insert_missing_rows(store, "links", links, link_key, "link_id")


def merge_topology(store: Store, documents: DataFrame) -> None:
    """Merge valid, parsed ``documents`` into a store's network tables. Existing rows keep their ids and values.

    Switches and hosts are keyed by name, ports by switch and port number, and links by their two ports. A new row
    takes its values from the earliest document. The merge is insert-only, so a rerun completes an interrupted merge.
    ``documents`` is evaluated several times and should be checkpointed.
    """
    run_concurrently(
        store.spark,
        lambda: _merge_switches_ports_links(store, documents),
        lambda: _insert_missing_rows(
            store, "end_hosts", topology_hosts(documents), ["name"], "host_id"
        ),
    )


def build_network_inventory(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return all switches, ports, links and hosts, deduplicated by ``natural_key`` keeping the lowest id."""
    ports = get_named_ports(read_table("ports"), read_table("switches")).select(
        "port_id", port_label()
    )
    links = read_table("links")
    for endpoint in (1, 2):
        links = links.join(
            ports.toDF(f"port{endpoint}_id", f"key{endpoint}"), f"port{endpoint}_id"
        )
    entities = {
        "switch": read_table("switches").withColumnRenamed("name", "natural_key"),
        "port": ports.toDF("id", "natural_key"),
        "link": links.withColumn("natural_key", concat_ws(">", "key1", "key2")),
        "host": read_table("end_hosts").withColumnRenamed("name", "natural_key"),
    }
    return (
        union_all(
            [
                conform_to_schema(
                    df.withColumn("entity", lit(entity)), INVENTORY_SCHEMA
                )
                for entity, df in entities.items()
            ]
        )
        .groupBy("entity", "natural_key")
        .agg(F.min(struct("id", "link_type", "bandwidth", "mac_address")).alias("row"))
        .select("entity", "natural_key", "row.*")
    )


def summarize_merge(
    inventory_before: DataFrame, inventory_after: DataFrame
) -> DataFrame:
    """Return the post-merge inventory with each entry's pre-merge id as ``stored_id`` (null for new entries)."""
    join_keys = ["entity", "natural_key"]
    joined = inventory_after.join(
        inventory_before.select(*join_keys, col("id").alias("stored_id")),
        join_keys,
        "left",
    )
    return joined.select(
        *join_keys, "id", "stored_id", "link_type", "bandwidth", "mac_address"
    )
