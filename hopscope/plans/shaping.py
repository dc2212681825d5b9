"""DataFrame utilities for building and tuning query plans."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, when
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching them by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    source_exprs = {
        name: name if name in rows.columns else "NULL" for name in schema.names
    }
    casts = (
        f"CAST({source_exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return rows.selectExpr(*casts)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimiser recognises as an empty relation."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join. A broadcast join would collect ``rows`` to the driver again for every batch."""
    return rows.hint("merge")


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter ``rows`` without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes a plain filter below the projections it depends on by inlining their expressions, so a
    line would be parsed once per column reference. A generator is not pushed down.
    """
    return rows.select(
        "*", explode(when(condition, array(lit(True)))).alias("_kept")
    ).drop("_kept")


def code_break(rows: DataFrame) -> DataFrame:
    """Start a new generated Java method for downstream operators, leaving the rows unchanged.

    Whole-stage codegen fuses a chain of projections into one method, and the JVM does not JIT-compile methods over
    8 KB, which makes a wide decoder several times slower. Each generator starts a new method.
    """
    return filter_without_pushdown(rows, lit(True))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not queue behind each other."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
