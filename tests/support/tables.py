"""Write, read and compare small tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hopscope.schemas import TABLE_SCHEMAS

PACKET_DEFAULTS = {
    "timestamp_seconds": 0.0,
    "src_ip": "10.0.0.1",
    "dst_ip": "10.0.0.2",
    "src_l4_port": 40000,
    "dst_l4_port": 5001,
    "protocol": "TCP",
    "total_length": 100,
    "tcp_flags": "",
    "sack_perm": False,
    "capture_file": "capture",
}


def packet(port=1, direction="out", **values):
    """Build a packet row captured at ``port``, with ``values`` overriding the defaults."""
    port_column = "src_port_id" if direction == "out" else "dst_port_id"
    return {
        **PACKET_DEFAULTS,
        "capture_direction": direction,
        port_column: port,
        **values,
    }


def _make_arrow_table(table_name, rows):
    schema = TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    if table_name == "packets":
        records = [
            {"id": number, "packet_number": number, **row}
            for number, row in enumerate(records, start=1)
        ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_table_df(spark, table_name, rows):
    """Create a DataFrame with the schema of ``table_name``. Packet IDs and numbers default to the row number."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write all tables to ``folder`` as Parquet, empty unless rows are given, and return its path."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def write_files(folder, files):
    """Write ``files``, a mapping from file name to text or bytes, to ``folder`` and return its path."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return [row.asDict() for row in df.collect()]


def run_duckdb_query(data_dir, statement, tables=TABLE_SCHEMAS):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def _sort_key(row):
    non_float_values = [
        (value is None, value) for value in row.values() if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        value for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(df, expected, tolerance=0.0):
    """Assert that ``df`` contains exactly the ``expected`` rows, ignoring order and keys that are not its columns."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(
        ({name: row[name] for name in df.columns} for row in expected), key=_sort_key
    )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
