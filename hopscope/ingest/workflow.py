"""End-to-end jobs that combine several pipeline steps."""

from dataclasses import replace

from pyspark.sql import DataFrame

from hopscope.functions.names import CAPTURE_SUFFIXES, DUMP_SUFFIX
from hopscope.ingest.conversion import write_new_dumps
from hopscope.ingest.loading import load_captures, load_dumps
from hopscope.ingest.receipts import summarize_protocols
from hopscope.operators.reports import (
    DEFAULT_SOURCE_IP,
    export_reports,
    build_report_digest,
    run_reports,
)
from hopscope.sources.folders import list_files
from hopscope.sources.store import LoadOptions, Store


def dumps_to_reports(
    store: Store, dump_dir: str, output: str, src_ip: str = DEFAULT_SOURCE_IP
) -> DataFrame:
    """Load dumps into a store with existing network tables, export all five reports, and return the export's digest."""
    load_dumps(store, dump_dir)
    reports = run_reports(store.table, src_ip=src_ip)
    read_json = store.spark.read.json
    export_reports(store.spark, reports, output)
    return build_report_digest(
        {name: read_json(f"{output}/{name}", df.schema) for name, df in reports.items()}
    )


def load_and_convert(store: Store, capture_dir: str, dump_dir: str) -> DataFrame:
    """Load captures using each packet's highest-layer protocol, and write a matching dump for each accepted capture.

    Stored rows keep their transport-layer fields regardless of protocol. Returns :func:`summarize_protocols` output.
    """
    load_captures(
        store,
        capture_dir,
        options=replace(store.options() or LoadOptions(), applications=True),
    )
    accepted = list_files(store.spark, capture_dir, CAPTURE_SUFFIXES).only(
        store.stored_files()
    )
    write_new_dumps(accepted, dump_dir, applications=True)
    return summarize_protocols(
        store, list_files(store.spark, dump_dir, [DUMP_SUFFIX]).lines()
    )
