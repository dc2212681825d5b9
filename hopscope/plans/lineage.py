"""Materialise intermediate results so that they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from hopscope.session import get_shared_folder


def fresh_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/hopscope-{label}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its row count."""
    checkpointed = checkpoint_df(rows)
    return checkpointed, checkpointed.count()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing a Parquet table to the shared folder.

    The table supports column pruning and has accurate size statistics. A checkpoint instead inherits Spark's size
    estimate, and every join multiplies those estimates. In an iterative self-join, the estimate grows to millions of
    digits and query planning stalls on the arithmetic.
    """
    return write_table(rows, fresh_path(rows.sparkSession, "scratch"))
