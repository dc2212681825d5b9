"""Load packet captures into a store and answer traffic questions from it."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hopscope import queries
from hopscope.functions.names import CAPTURE_SUFFIXES
from hopscope.ingest import (
    compaction,
    conversion,
    loading,
    merging,
    network,
    receipts,
    retention,
    workflow,
)
from hopscope.operators import reports
from hopscope.operators.pseudonyms import MissingKey, pseudonymize_addresses
from hopscope.plans.lineage import checkpoint_df, write_table
from hopscope.session import get_session
from hopscope.sources.captures import summarize_captures
from hopscope.sources.commits import ConcurrentWrite
from hopscope.sources.folders import list_files
from hopscope.sources.store import LoadOptions, Store
from hopscope.sources.tables import read_table, read_tables
from hopscope.sources.topology import read_documents, get_valid_documents
from hopscope.streaming import dashboard, live, watch
from hopscope.streaming.running import read_packet_stream

LIVE_REPORTS = {
    "packets_per_port": (live.live_packets_per_port, ["ports", "switches"]),
    "link_throughput": (live.live_link_throughput, ["links", "ports", "switches"]),
    "top_talkers": (live.live_top_talkers, []),
    "flowlets": (live.live_flowlets, []),
    "traffic_trend": (live.live_traffic_trend, []),
    "unanswered_syns": (live.live_unanswered_syns, ["ports", "links"]),
}
PATH_ARG_HELP = {
    "store": "folder of the store",
    "tables": "a store, or a folder of <table>.parquet",
    "captures": "folder of .pcap and .pcapng files",
    "dumps": "folder of .txt dumps",
    "topology": "a topology document, or a folder of them",
    "folder": "the folder in which new files appear",
    "output": "where to write the result",
}
LOAD_OPTION_HELP = {
    "full_flags": "keep whole TCP flag groups of dump lines",
    "global_clock": "count the times of all captures from one origin",
    "applications": "name captured frames by their highest protocol",
}
NAME_VALUE_ARG_KWARGS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}


class BadSetting(ValueError):
    """A query was given a setting that it lacks, or a value that cannot be read."""


USER_ERRORS = (
    BadSetting,
    ConcurrentWrite,
    FileExistsError,
    FileNotFoundError,
    MissingKey,
    loading.ConflictingOptions,
    loading.InvalidTopology,
)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of :mod:`hopscope.queries` by name."""
    modules = [
        import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(
    spark: SparkSession,
    store: str,
    topology: str,
    captures: str,
    dumps: str,
    options: LoadOptions | None,
) -> DataFrame:
    """Load a topology, all dumps, and the captures that have no dump."""
    loading.load_network(Store(spark, store), topology, captures, dumps, options)
    return receipts.summarize_ports(Store(spark, store))


def _load_dumps(
    spark: SparkSession,
    store: str,
    dumps: str,
    replace: bool,
    options: LoadOptions | None,
) -> DataFrame:
    """Load text dumps into a store that has its network."""
    loading.load_dumps(Store(spark, store), dumps, replace, options)
    return _status(spark, store)


def _load_captures(
    spark: SparkSession,
    store: str,
    captures: str,
    replace: bool,
    options: LoadOptions | None,
) -> DataFrame:
    """Load binary captures into a store that has its network."""
    loading.load_captures(Store(spark, store), captures, replace, options)
    return _status(spark, store)


def _load_and_convert(
    spark: SparkSession, store: str, captures: str, dumps: str
) -> DataFrame:
    """Store captures under their highest protocol, and write dumps that agree."""
    return workflow.load_and_convert(Store(spark, store), captures, dumps)


def _reprocess(
    spark: SparkSession,
    store: str,
    captures: str,
    dumps: str,
    options: LoadOptions | None,
) -> DataFrame:
    """Try again the files whose last attempt did not succeed."""
    return loading.reprocess_failed(Store(spark, store), captures, dumps, options)


def _status(spark: SparkSession, store: str) -> DataFrame:
    """Show each file's last load attempt."""
    return Store(spark, store).statuses().drop("checksum", "first_load")


def _rejects(spark: SparkSession, store: str) -> DataFrame:
    """Show the rejected files and lines with their reasons."""
    return Store(spark, store).rejects()


def _superseded_folders_df(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.createDataFrame(
        [(folder,) for folder in folders], "superseded_folder string"
    )


def _compact(spark: SparkSession, store: str, max_files: int | None) -> DataFrame:
    """Rewrite a store into a few files clustered by time, and list the folders that you can then delete."""
    return _superseded_folders_df(
        spark, compaction.compact_store(Store(spark, store), max_files)
    )


def _expire(
    spark: SparkSession, store: str, days: float, present: datetime | None
) -> DataFrame:
    """Fold old files into a daily history, and list the folders that you must delete to be rid of their packets."""
    return _superseded_folders_df(
        spark, retention.expire_packets(Store(spark, store), timedelta(days), present)
    )


def _history(spark: SparkSession, store: str) -> DataFrame:
    """Show the traffic per day of arrival, port and protocol, both of expired and of stored packets."""
    return retention.get_traffic_by_tier(Store(spark, store))


def _merge_captures(
    spark: SparkSession, tables: str, captures: str, output: str
) -> DataFrame:
    """Write one time-ordered capture per switch and day, and show the captures that were left out."""
    merging.merge_captures(
        captures, output, *read_tables(spark, tables, "ports", "switches")
    )
    return spark.read.parquet(
        f"{output}/{merging.MERGED_FOLDER}/{merging.REJECTS_TABLE}"
    )


def _list_captures(spark: SparkSession, captures: str) -> DataFrame:
    """Show each capture's container, health, frame count and period."""
    return summarize_captures(list_files(spark, captures, CAPTURE_SUFFIXES).locations())


def _convert(
    spark: SparkSession, captures: str, dumps: str, applications: bool
) -> DataFrame:
    """Write a text dump for every capture that has none."""
    return conversion.convert_captures(spark, captures, dumps, applications)


def _catalogue_topologies(spark: SparkSession, topology: str, output: str) -> DataFrame:
    """Validate topology documents and write the tables of each."""
    return network.catalogue_topologies(read_documents(spark, topology), output)


def _merge_topology(spark: SparkSession, store: str, topology: str) -> DataFrame:
    """Add to a store's network what valid topology documents have and it lacks."""
    network.merge_topology(
        Store(spark, store),
        checkpoint_df(get_valid_documents(read_documents(spark, topology))),
    )
    return network.build_network_inventory(Store(spark, store).table)


def _watch(
    spark: SparkSession,
    kind: str,
    store: str,
    folder: str,
    interval: str | None,
    options: LoadOptions | None,
) -> DataFrame:
    """Load each file that appears in a folder exactly once."""
    watching = watch.watch_folders(
        Store(spark, store), {kind: folder}, f"{store}/watch/{kind}", interval, options
    )
    watching.awaitTermination()
    return _status(spark, store)


def _watch_reports(
    spark: SparkSession,
    store: str,
    captures: str,
    dumps: str,
    output: str,
    src_ip: str,
    **settings: object,
) -> DataFrame:
    """Load each file that appears or changes in two folders, and keep all five reports current."""
    watching = dashboard.watch_and_update_reports(
        Store(spark, store), captures, dumps, output, src_ip=src_ip, **settings
    )
    watching.awaitTermination()
    return reports.build_report_digest(
        dashboard.Dashboard(Store(spark, store), output, src_ip).read()
    )


def _live(
    spark: SparkSession,
    name: str,
    tables: str,
    folder: str,
    output: str,
    interval: str | None,
) -> DataFrame:
    """Keep a report current as packet files appear in a folder, or loads in a store."""
    build, network_tables = LIVE_REPORTS[name]
    report = build(
        read_packet_stream(spark, folder),
        *read_tables(spark, tables, *network_tables),
        output,
    )
    report.start(interval).awaitTermination()
    return report.read()


def _export(
    spark: SparkSession, tables: str, output: str, report: list[str] | None, src_ip: str
) -> DataFrame:
    """Write the dashboard's reports as JSON records, and show where each one lies."""
    chosen = reports.run_reports(
        partial(read_table, spark, tables), report or reports.REPORT_NAMES, src_ip
    )
    reports.export_reports(spark, chosen, output)
    return spark.createDataFrame(
        [(name, f"{output}/{name}") for name in chosen], "report string, folder string"
    )


def _dumps_to_reports(
    spark: SparkSession, store: str, dumps: str, output: str, src_ip: str
) -> DataFrame:
    """Load text dumps, then export all five reports."""
    return workflow.dumps_to_reports(Store(spark, store), dumps, output, src_ip)


def _pseudonymize(
    spark: SparkSession, tables: str, output: str, key_file: Path
) -> DataFrame:
    """Write a copy of the packets with keyed pseudonyms for their addresses."""
    return write_table(
        pseudonymize_addresses(
            read_table(spark, tables, "packets"), key_file.read_bytes()
        ),
        output,
    )


def _get_query_settings(
    query: Callable[..., DataFrame],
) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(query).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.default is not parameter.empty
    }


def _format_query_help(name: str, query: Callable[..., DataFrame]) -> str:
    settings = " ".join(
        f"{key}={json.dumps(parameter.default)}"
        for key, parameter in _get_query_settings(query).items()
    )
    return f"  {name:26}{query.__doc__}\n  {'':26}{settings}".rstrip()


def _parse_setting_value(
    query: Callable[..., DataFrame], key: str, text: str
) -> object:
    """Text is taken as it stands; numbers, lists, booleans and null are written as in JSON."""
    known = _get_query_settings(query)
    if key not in known:
        raise BadSetting(
            f"{query.__name__} has no setting {key}; it has: {', '.join(known) or 'none'}"
        )
    if known[key].annotation in (str, str | None) and text != "null":
        return text
    try:
        value = json.loads(text)
    except ValueError:
        value = text
    if isinstance(value, str):
        raise BadSetting(
            f"{key} takes a value like {json.dumps(known[key].default)}, not {text}"
        )
    return value


def _query(
    spark: SparkSession, name: str, tables: str, settings: list[list[str]]
) -> DataFrame:
    """Run a ready-made query."""
    query = get_builtin_queries()[name]
    return query(
        spark,
        tables,
        **{key: _parse_setting_value(query, key, text) for key, text in settings},
    )


def _sql(
    spark: SparkSession,
    tables: str,
    text: str | None,
    file: Path | None,
    param: list[list[str]],
) -> DataFrame:
    """Run your own Spark SQL over the five tables."""
    statement = file.read_text(encoding="utf-8") if file else text
    return reports.sql_query(
        spark, partial(read_table, spark, tables), statement, dict(param)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hopscope", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[..., DataFrame | None], *paths: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for path in paths:
            own.add_argument(f"--{path}", required=True, help=PATH_ARG_HELP[path])
        own.add_argument(
            "--json",
            metavar="PATH",
            help="write the whole result to this new folder, as JSON records",
        )
        own.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="otherwise print this many rows",
        )
        own.set_defaults(run=run)
        return own

    whole_load = command(_load, "store", "topology", "captures", "dumps")
    dumps = command(_load_dumps, "store", "dumps")
    captures = command(_load_captures, "store", "captures")
    for loader in (dumps, captures):
        loader.add_argument(
            "--replace",
            action="store_true",
            help="read files again that the store already holds",
        )
    command(_load_and_convert, "store", "captures", "dumps")
    retry = command(_reprocess, "store", "captures", "dumps")
    command(_status, "store")
    command(_rejects, "store")
    command(_compact, "store").add_argument(
        "--max-files", type=int, help="by default one per million rows"
    )
    expiry = command(_expire, "store")
    expiry.add_argument(
        "--days",
        type=float,
        required=True,
        help="how long packets are kept after their file arrived",
    )
    expiry.add_argument(
        "--present",
        type=datetime.fromisoformat,
        help="the time to count back from, by default now",
    )
    command(_history, "store")
    command(_merge_captures, "tables", "captures", "output")
    command(_list_captures, "captures")
    convert = command(_convert, "captures", "dumps")
    convert.add_argument(
        "--applications", action="store_true", help=LOAD_OPTION_HELP["applications"]
    )
    command(_catalogue_topologies, "topology", "output")
    command(_merge_topology, "store", "topology")

    watching = command(_watch, "store", "folder")
    keeping = command(_live, "tables", "folder", "output")
    following = command(_watch_reports, "store", "captures", "dumps", "output")
    watching.add_argument("kind", choices=loading.SUFFIXES)
    keeping.add_argument("name", choices=LIVE_REPORTS)
    for stream in (watching, keeping, following):
        stream.add_argument(
            "--interval",
            help="such as '1 minute'; without it, stop when all input is worked off",
        )
    for loader in (whole_load, dumps, captures, retry, watching, following):
        group = loader.add_argument_group(
            "options that a store's first load fixes for all later ones"
        )
        for name, text in LOAD_OPTION_HELP.items():
            flag = f"--{name.replace('_', '-')}"
            group.add_argument(
                flag, dest="options", action="append_const", const=name, help=text
            )

    export = command(_export, "tables", "output")
    one_run = command(_dumps_to_reports, "store", "dumps", "output")
    export.add_argument(
        "--report",
        action="append",
        choices=reports.REPORT_NAMES,
        help="all five unless given",
    )
    for reporting in (export, one_run, following):
        reporting.add_argument(
            "--src-ip",
            default=reports.DEFAULT_SOURCE_IP,
            help="the sender whose flows are listed",
        )

    sharing = command(_pseudonymize, "tables", "output")
    sharing.add_argument(
        "--key-file",
        type=Path,
        required=True,
        help="a local file that holds the secret key",
    )

    query = command(_query, "tables")
    ready = get_builtin_queries()
    query.add_argument("name", choices=ready, metavar="name")
    query.add_argument(
        "--set",
        dest="settings",
        help="change a setting of the query",
        **NAME_VALUE_ARG_KWARGS,
    )
    query.epilog = "queries and their settings:\n" + "\n".join(
        _format_query_help(name, ready[name]) for name in sorted(ready)
    )

    sql = command(_sql, "tables")
    statement = sql.add_mutually_exclusive_group(required=True)
    statement.add_argument("--text", help="the statement")
    statement.add_argument(
        "--file", type=Path, help="a local file that holds the statement"
    )
    sql.add_argument("--param", help="binds :NAME", **NAME_VALUE_ARG_KWARGS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or write its result."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    run, json_path, rows_to_show = (
        arguments.pop(name) for name in ("run", "json", "show")
    )
    if arguments.get("options"):
        arguments["options"] = LoadOptions(**dict.fromkeys(arguments["options"], True))
    try:
        result = run(get_session(), **arguments)
    except USER_ERRORS as error:
        parser.exit(1, f"{error}\n")
    if result is not None and json_path:
        reports.write_json(result, json_path)
    elif result is not None:
        result.show(rows_to_show, truncate=False)
