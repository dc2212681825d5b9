"""Read Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from hopscope.schemas import NETWORK_TABLE_SCHEMAS, TABLE_SCHEMAS
from hopscope.sources.storage import get_size_bytes
from hopscope.sources.store import Store

BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, or the store table of that name if ``data_dir`` is a store."""
    store = Store(spark, data_dir).snapshot()
    if store.state().number and name in ("packets", *NETWORK_TABLE_SCHEMAS):
        return store.table(name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir`` and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def _read_raw_input(
    spark: SparkSession, data_dir: str, name: str, columns: list[str], *keys: str
) -> DataFrame:
    """Read a raw input table, repartitioning by ``keys`` if it is too small for Spark to split.

    Raw input compresses so well that file size is a poor estimate of processing cost.
    """
    df = read_table(spark, data_dir, name).selectExpr(*columns)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        get_size_bytes(spark, f"{data_dir}/{name}.parquet") < num_cores * BYTES_PER_CORE
    )
    return df.repartition(num_cores, *keys) if is_small else df


def read_archived_captures(
    spark: SparkSession, data_dir: str, name: str = "capture_files"
) -> DataFrame:
    """Read a table of captures as ``file_name``, ``size_bytes`` and ``content``."""
    columns = [
        "capture_file AS file_name",
        "bigint(length(content)) AS size_bytes",
        "content",
    ]
    return _read_raw_input(spark, data_dir, name, columns, "file_name")


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``dump_lines`` with the schema of lines read from a folder: ``file_name``, ``line_number`` and ``line``."""
    columns = ["dump_file AS file_name", "line_number", "line"]
    return _read_raw_input(
        spark, data_dir, "dump_lines", columns, "file_name", "line_number"
    )


def read_archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed topology documents from ``topology_files``."""
    return _read_raw_input(spark, data_dir, "topology_files", ["*"], "topology_file")
