"""Edge-case captures and dumps written to disk, with their expected ingestion results."""

from functools import partial
from pathlib import Path

from hopscope.ingest.network import import_network
from hopscope.sources.store import Store
from hopscope.sources.tables import read_table
from tests.support import plain_ingest
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import assert_same_rows, write_files, write_tables


class Site:
    def __init__(self, spark, root):
        tables = make_edge_case_tables()
        # In a real file, only an empty dump can have a null line.
        tables["dump_lines"] = [
            (
                name,
                line_number,
                "" if line is None and line_number > 1 else line,
                arrived_at,
            )
            for name, line_number, line, arrived_at in tables["dump_lines"]
        ]
        self.spark = spark
        self.tables = write_tables(root, **tables)
        self.captures = {name: content for name, _, content in tables["capture_files"]}
        self.dumps = {}
        for name, _, line, _ in tables["dump_lines"]:
            self.dumps[name] = self.dumps.get(name, "") + (
                "" if line is None else f"{line}\n"
            )
        self.capture_dir = write_files(root / "captures", self.captures)
        self.dump_dir = write_files(root / "dumps", self.dumps)
        self.capture_outcomes = plain_ingest.capture_outcomes(self.tables)
        self.dump_outcomes = plain_ingest.dump_outcomes(self.tables)

    def new_store(self, root):
        """Create a store with the network tables imported and no packets."""
        store = Store(self.spark, str(root))
        import_network(store, partial(read_table, self.spark, self.tables))
        return store


def assert_store_matches(store, outcomes):
    """Assert that the store's packets, rejects and file statuses match ``outcomes`` and packet IDs are unique."""
    expected_packets = plain_ingest.packets_of(outcomes)
    assert_same_rows(store.packets().drop("id"), expected_packets)
    assert store.packets().select("id").dropna().distinct().count() == len(
        expected_packets
    )
    assert_same_rows(store.rejects(), plain_ingest.get_rejects(outcomes))
    statuses_df = store.statuses().select(
        "file_name", "status", "lines_read", "rows_loaded"
    )
    assert_same_rows(statuses_df, plain_ingest.get_file_statuses(outcomes))


def get_file_mtimes(store):
    """Return the modification time of every file in the store, to detect whether a job wrote anything."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.root).rglob("*")
        if path.is_file()
    }


def crash_after(func):
    """Wrap ``func`` to raise InterruptedError after it completes, simulating a job crash."""

    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise InterruptedError

    return wrapper
