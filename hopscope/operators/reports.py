"""Build the five dashboard reports and their chart series, export them as JSON, and run ad hoc SQL.

``table`` is always a function that loads a DataFrame by table name, such as :meth:`hopscope.sources.store.Store.table`.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    from_json,
    inline,
    length,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import DecimalType, NumericType, StructField, StructType

from hopscope.functions.packets import port_label
from hopscope.operators.flowlets import flowlet_count
from hopscope.operators.flows import distinct_flows
from hopscope.operators.links import link_throughput
from hopscope.operators.traffic import average_payload, packets_per_port
from hopscope.plans.shaping import run_concurrently, union_all
from hopscope.schemas import NETWORK_TABLE_SCHEMAS
from hopscope.sources.folders import list_files
from hopscope.sources.storage import get_writer_with_success_marker, replace_folder

TableSource = Callable[[str], DataFrame]

# Default source IP for the dashboard's flow list: the first host of an emulated network.
DEFAULT_SOURCE_IP = "10.0.0.1"
REPORT_NAMES = (
    "packets_per_port",
    "link_throughput",
    "distinct_flows",
    "flowlet_count",
    "average_payload",
)


def run_reports(
    table: TableSource,
    names: Iterable[str] = REPORT_NAMES,
    src_ip: str = DEFAULT_SOURCE_IP,
) -> dict[str, DataFrame]:
    """Build the named reports (all five by default), each in its final sort order."""
    packets = table("packets")
    builders = {
        "packets_per_port": lambda: packets_per_port(
            packets, table("ports"), table("switches")
        ),
        "link_throughput": lambda: link_throughput(
            packets, table("links"), table("ports"), table("switches")
        ),
        "distinct_flows": lambda: distinct_flows(packets, src_ip),
        "flowlet_count": lambda: flowlet_count(packets),
        "average_payload": lambda: average_payload(packets),
    }
    return {name: builders[name]() for name in names}


def write_json(rows: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder as JSON Lines, preserving row order and nulls and casting decimals to double."""
    decimal_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    output_df = rows.withColumns(
        {name: rows[f"`{name}`"].cast("double") for name in decimal_columns}
    )
    get_writer_with_success_marker(output_df).json(
        path, ignoreNullFields=False, compression="none"
    )


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output: str
) -> None:
    """Export each report to ``<output>/<name>``, replacing its previous export.

    Each report is written to a staging folder and renamed once complete, so an interrupted run leaves the last good
    export intact. Superseded exports are archived under ``<output>/_history``, which Spark's readers ignore.
    """

    def export_report(name: str) -> None:
        replace_folder(
            spark,
            f"{output}/{name}",
            f"{output}/_history/{name}",
            partial(write_json, reports[name]),
        )

    run_concurrently(spark, *(partial(export_report, name) for name in reports))


def _read_exported_records(
    spark: SparkSession, name: str, schema: StructType, output: str
) -> DataFrame:
    def build_field_struct(field: StructField) -> Column:
        value = col("record")[field.name]
        is_numeric = isinstance(field.dataType, NumericType)
        return struct(
            lit(field.name).alias("field"),
            (lit(None) if is_numeric else value).cast("string").alias("text_value"),
            (value if is_numeric else lit(None)).cast("double").alias("number_value"),
        )

    lines = (
        list_files(spark, f"{output}/{name}", [".json"])
        .lines()
        .filter(col("line").isNotNull())
    )
    return lines.withColumn("record", from_json("line", schema)).select(
        lit(name).alias("report"),
        "file_name",
        "line_number",
        array(*map(build_field_struct, schema)).alias("fields"),
    )


def read_exported_fields(
    spark: SparkSession, schemas: Mapping[str, StructType], output: str
) -> DataFrame:
    """Read an export back as one row per report, record and field. Records are numbered in file and line order."""
    readers = (
        partial(_read_exported_records, spark, name, schema, output)
        for name, schema in schemas.items()
    )
    records = union_all(run_concurrently(spark, *readers))
    report_window = Window.partitionBy("report").orderBy(
        length("file_name"), "file_name"
    )
    file_counts = records.groupBy("report", "file_name").count()
    file_counts = file_counts.withColumn(
        "records_before", F.sum("count").over(report_window) - col("count")
    )
    record_number = (col("records_before") + col("line_number")).alias("record_number")
    return records.join(file_counts, ["report", "file_name"]).select(
        "report", record_number, inline("fields")
    )


def build_chart_series(port_report: DataFrame, link_report: DataFrame) -> DataFrame:
    """Build labelled bar chart series from the port and link reports. Both are bounded by the size of the network."""

    def build_series(
        report: DataFrame,
        series_name: str,
        label: Column,
        value_column: str,
        *order_by: Column | str,
    ) -> DataFrame:
        return report.select(
            lit(series_name).alias("series"),
            row_number()
            .over(Window.orderBy(*order_by))
            .cast("long")
            .alias("bar_number"),
            label.alias("label"),
            col(value_column).cast("double").alias("value"),
        )

    link_label = concat_ws(
        " → ",
        *(coalesce(endpoint, lit("null")) for endpoint in ("endpoint1", "endpoint2")),
    )
    port_order = desc("percent_of_total"), "switch_name", "port_number"
    link_order = desc_nulls_last("kilobits_per_second"), "link_id"
    return build_series(
        port_report, "packets_per_port", port_label(), "packet_count", *port_order
    ).unionByName(
        build_series(
            link_report,
            "link_throughput",
            link_label,
            "kilobits_per_second",
            *link_order,
        )
    )


def build_report_digest(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into one DataFrame, reducing each row to a ``label`` and its primary metric as ``value``."""
    digest_columns = {
        "packets_per_port": (port_label(), "packet_count"),
        "link_throughput": (col("link_id").cast("string"), "kilobits_per_second"),
        "distinct_flows": (
            concat_ws(" ", "dst_ip", "src_l4_port", "dst_l4_port", "protocol"),
            "total_bytes",
        ),
        "flowlet_count": (lit("all"), "estimated_outbound_flowlet_count"),
        "average_payload": (col("capture_direction"), "avg_payload_length"),
    }
    return union_all(
        [
            reports[name]
            .select(lit(name), label, col(value_column).cast("double"))
            .toDF("report", "label", "value")
            for name, (label, value_column) in digest_columns.items()
            if name in reports
        ]
    )


def sql_query(
    spark: SparkSession,
    table: TableSource,
    text: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register the five tables as temporary views and run a Spark SQL query. ``hosts`` is an alias for ``end_hosts``.

    Named parameters (``:name``) are bound as values and never parsed as SQL.
    """
    views = {name: table(name) for name in ("packets", *NETWORK_TABLE_SCHEMAS)}
    for name, df in {**views, "hosts": views["end_hosts"]}.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(parameters or {}))
