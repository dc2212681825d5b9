"""Spark session creation and configuration."""

import tempfile
import warnings
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "hopscope",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load generates more classes than the default cache holds, so a stream would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders make the compiler resolve every name remotely and prevent streams from reusing classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # A load writes three kinds of file at once. Concurrent writers avoid sorting the rows by kind first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # With ICU enabled, the first lower() in each JVM stalls all its tasks while Unicode case tables are built.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every column expression makes the wide decoding plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 2**20


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings`` overriding the defaults. The defaults do not affect results."""
    conf = SparkConf().setAll(list({**DEFAULT_SPARK_CONF, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to jobs started within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    By default, rows containing whole files fill 64 MiB batches, and each worker holds several times that in memory.
    The setting is not restored because Spark only reads it at execution time. It does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted as jobs finish, rather than at the next driver GC.

    Intended for jobs that write out their results, so their shuffle files are never read again.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory. On a cluster, a ``file:``
    path must be mounted on every node, which cannot be verified here.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hopscope-")
    elif checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
        warnings.warn(
            f"{checkpoint_dir} must be mounted on every machine, or intermediate results will be lost",
            stacklevel=2,
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")
