import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hopscope.ingest import loading, receipts, workflow
from hopscope.ingest.conversion import convert_captures
from hopscope.sources.store import LoadOptions, Store
from hopscope.sources.tables import read_table
from tests.support import plain_ingest, wire
from tests.support.awkward import DIAMOND_TOPOLOGY, VALID_LINE, NOON
from tests.support.site import assert_store_matches, get_file_mtimes
from tests.support.tables import (
    assert_same_rows,
    packet,
    collect_rows,
    make_table_df,
    write_files,
)

UDP_FRAME = wire.ethernet(wire.ipv4(wire.udp()))


def test_load_dumps_is_idempotent(site, store):
    loading.load_dumps(store, site.dump_dir)
    assert_store_matches(store, site.dump_outcomes)
    mtimes = get_file_mtimes(store)
    loading.load_dumps(store, site.dump_dir)
    loading.load_dumps(store, site.dump_dir, replace=True)
    assert get_file_mtimes(store) == mtimes


def test_empty_folder_creates_packet_table_once(spark, store, tmp_path):
    for _ in range(2):
        loading.load_dumps(store, write_files(tmp_path / "dumps", {}))
    assert store.loads() == [1] and read_table(spark, store.root, "packets").isEmpty()


def test_load_captures_is_idempotent_and_preserves_dumps(site, store):
    loading.load_dumps(store, site.dump_dir)
    loading.load_captures(store, site.capture_dir)
    assert_store_matches(store, site.dump_outcomes | site.capture_outcomes)
    mtimes = get_file_mtimes(store)
    loading.load_captures(store, site.capture_dir, replace=True)
    assert get_file_mtimes(store) == mtimes


def test_interrupted_load_commits_nothing_and_retry_adds_no_duplicates(
    site, store, monkeypatch
):
    write_parquet = DataFrameWriter.parquet

    def fail_on_log_write(writer, path):
        if "ingest_log" in path:
            raise InterruptedError
        write_parquet(writer, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_log_write)
        loading.load_dumps(store, site.dump_dir)
    assert list(Path(store.root).glob("rows/*/*/kind=*bound/*.parquet"))
    assert_store_matches(store, {})
    loading.load_dumps(store, site.dump_dir)
    assert_store_matches(store, site.dump_outcomes)


def test_replace_overwrites_only_incoming_files(spark, store, tmp_path):
    names = ["s1-eth1_in.txt", "s1-eth2_in.txt", "s1-eth3_in.txt", "s9-eth1_in.txt"]
    existing_packets = [
        packet(capture_file=name, id=10**15 + number)
        for number, name in enumerate(names)
    ]
    loading.import_packets(store, make_table_df(spark, "packets", existing_packets))
    incoming_files = {
        names[0]: f"{VALID_LINE}\n" * 2,
        names[1]: "",
        names[3]: VALID_LINE,
        "s2-eth1_in.txt": VALID_LINE,
    }
    loading.load_dumps(
        store, write_files(tmp_path / "dumps", incoming_files), replace=True
    )

    assert sorted(
        map(tuple, receipts.summarize_file_changes(store, since_load=1).collect())
    ) == [
        ("s1-eth1_in.txt", "replaced", 1, 2, 148),
        ("s1-eth2_in.txt", "replaced", 1, 0, 0),
        ("s1-eth3_in.txt", "kept", 1, 1, 100),
        ("s2-eth1_in.txt", "added", 0, 1, 74),
        ("s9-eth1_in.txt", "kept", 1, 1, 100),
    ]
    ids = sorted(row.id for row in store.packets().collect())
    assert ids[:2] == [10**15 + 2, 10**15 + 3] and len(set(ids)) == 5
    with pytest.raises(ValueError):
        loading.import_packets(store, make_table_df(spark, "packets", existing_packets))


def test_reloading_lines_rewrites_only_changed_dumps(spark, store):
    def load_lines(second_line):
        lines = [
            ("s1-eth1_in.txt", 1, VALID_LINE),
            ("s1-eth2_out.txt", 1, second_line),
            ("notes", 1, VALID_LINE),
        ]
        lines_df = spark.createDataFrame(
            lines, "file_name string, line_number long, line string"
        )
        loading.load_dump_lines(
            store, lines_df, store.table("ports"), store.table("switches")
        )
        return {
            row.capture_file: (row.id, row.seq, row.ack)
            for row in store.packets().collect()
        }

    line = "1 0.5 10.0.0.1 → 10.0.0.2 TCP 74 40000 → 5001 Seq=5"
    initial = load_lines(line)
    mtimes = get_file_mtimes(store)
    assert load_lines(line) == initial and get_file_mtimes(store) == mtimes
    updated = load_lines(line.replace("Seq", "Ack"))
    assert updated["s1-eth1_in.txt"] == initial["s1-eth1_in.txt"] and updated[
        "s1-eth2_out.txt"
    ][1:] == (None, 5)


def test_global_clock_is_relative_to_earliest_frame_of_first_load(store, tmp_path):
    captures = {
        "s1-eth1_in.pcap": wire.pcap([UDP_FRAME], times=[300]),
        "s1-eth2_out.pcap": wire.pcap([UDP_FRAME], times=[50]),
    }
    loading.load_captures(
        store,
        write_files(tmp_path / "captures", captures),
        options=LoadOptions(global_clock=True),
    )
    assert sorted(row.timestamp_seconds for row in store.packets().collect()) == [
        0.0,
        0.00025,
    ]
    late_captures = {"s1-eth3_in.pcap": wire.pcap([UDP_FRAME] * 2, times=[0, 550])}
    loading.load_captures(store, write_files(tmp_path / "captures", late_captures))
    assert sorted(row.timestamp_seconds for row in store.packets().collect()) == [
        -0.00005,
        0.0,
        0.00025,
        0.0005,
    ]


def test_rejected_files_are_counted_but_not_stored_row_by_row(spark, store, tmp_path):
    captures = {
        "s9-eth1_in.pcap": wire.pcap([UDP_FRAME] * 50),
        "s1-eth1_in.pcap": wire.pcap([UDP_FRAME] * 41)[:-1],
    }
    dumps = {"nameless.txt": f"{VALID_LINE}\n" * 30}
    loading.load_folders(
        store,
        write_files(tmp_path / "captures", captures),
        write_files(tmp_path / "dumps", dumps),
    )
    assert sorted(row.lines_read for row in store.statuses().collect()) == [30, 40, 50]
    assert spark.read.parquet(f"{store.root}/rows").count() == 3


def test_dumps_and_rows_report_highest_layer_protocol(store, tmp_path):
    # Synthetic HTTP request.
    request = wire.ethernet(wire.ipv4(wire.tcp(payload=b"GET /index HTTP/1.1\r\n")))
    captures = {
        "s1-eth1_in.pcap": wire.pcap([request, UDP_FRAME, request]),
        "s9-eth1_in.pcap": wire.pcap([request]),
    }
    folders = write_files(tmp_path / "captures", captures), str(tmp_path / "dumps")
    for _ in range(2):
        assert sorted(workflow.load_and_convert(store, *folders).collect()) == [
            ("s1-eth1_in.pcap", "HTTP", 2, 150, 42, 1, 2),
            ("s1-eth1_in.pcap", "UDP", 1, 60, 0, 1, 1),
        ]
    [dump] = (tmp_path / "dumps").iterdir()
    assert (
        dump.read_text().splitlines()[0]
        == "1 0.000000000 10.0.0.1 → 10.0.0.2 HTTP 75 GET /index HTTP/1.1"
    )
    assert (
        store.loads() == [1]
        and store.packets().filter("protocol = 'HTTP' AND seq = 1").count() == 2
    )


def test_large_dump_is_written_in_parts(spark, tmp_path, monkeypatch):
    capture_dir = write_files(
        tmp_path / "captures",
        {"large.pcap": wire.pcap([UDP_FRAME] * 120), "small.pcap": wire.pcap([])},
    )
    convert_captures(spark, capture_dir, str(tmp_path / "whole"))
    monkeypatch.setattr("hopscope.sources.captures.MOST_BYTES_PER_TASK", 1_000)
    monkeypatch.setattr("hopscope.ingest.conversion.LINES_PER_PART", 10)
    monkeypatch.setattr(
        "hopscope.ingest.conversion.fresh_path", lambda *_: str(tmp_path / "parts")
    )
    convert_captures(spark, capture_dir, str(tmp_path / "joined"))
    single_part, multipart = (
        {file.name: file.read_text() for file in tmp_path.glob(f"{folder}/*")}
        for folder in ("whole", "joined")
    )
    assert single_part == multipart and len(list(tmp_path.glob("parts/*/*"))) == 13


def test_load_network_does_not_load_both_capture_and_its_dump(spark, site, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    topology_dir = write_files(
        tmp_path / "topology",
        {"good.json": json.dumps({"topology": DIAMOND_TOPOLOGY}), "later.json": "{"},
    )
    loading.load_network(store, topology_dir, site.capture_dir, site.dump_dir)

    ports = collect_rows(receipts.summarize_ports(store))
    port_ids = {
        (port["switch_name"], port["port_number"]): port["port_id"] for port in ports
    }
    capture_outcomes = plain_ingest.capture_outcomes(site.tables, port_ids)
    assert capture_outcomes.pop("s1-eth1_in.pcap").packets
    outcomes = plain_ingest.dump_outcomes(site.tables, port_ids) | capture_outcomes
    assert_store_matches(store, outcomes)
    assert sum(port["packets_in"] + port["packets_out"] for port in ports) == len(
        plain_ingest.packets_of(outcomes)
    )

    packets = collect_rows(store.packets())
    updated_dump_dir = write_files(
        tmp_path / "dumps", {**site.dumps, "s1-eth1_out.pcap.txt": VALID_LINE}
    )
    loading.load_network(store, topology_dir, site.capture_dir, updated_dump_dir)
    assert_same_rows(store.packets(), packets)
    assert_same_rows(receipts.summarize_ports(store), ports)


def test_invalid_topology_raises_before_any_write(spark, site, tmp_path):
    topology_dir = write_files(
        tmp_path / "topology", {"bad.json": '{"topology": {"links": [["s1", "h1"]]}}'}
    )
    with pytest.raises(loading.InvalidTopology):
        loading.load_network(
            Store(spark, str(tmp_path / "store")),
            topology_dir,
            site.capture_dir,
            site.dump_dir,
        )
    assert not (tmp_path / "store").exists()


def test_only_files_whose_last_attempt_failed_are_retried(spark, store, tmp_path):
    after_noon = NOON + timedelta(microseconds=1)
    log_rows = [
        *(("s1-eth1_in.txt", NOON, "loaded"), ("s1-eth1_in.txt", after_noon, None)),
        *(("s1-eth2_in.txt", NOON, "failed"), ("s1-eth2_in.txt", NOON, "loaded")),
        *(
            ("s1-eth1_in.pcap", NOON, status)
            for status in ("skipped", None, "failed", "failed")
        ),
        ("s9-eth1_in.txt", NOON + timedelta(days=99_999), "failed"),
        ("gone.txt", NOON, "failed"),
    ]
    loading.import_log(store, make_table_df(spark, "ingest_log", log_rows))
    dumps = dict.fromkeys(
        ["s1-eth1_in.txt", "s1-eth2_in.txt", "s1-eth3_in.txt", "s9-eth1_in.txt"],
        VALID_LINE,
    )
    folders = (
        write_files(
            tmp_path / "captures", {"s1-eth1_in.pcap": wire.pcap([UDP_FRAME] * 2)}
        ),
        write_files(tmp_path / "dumps", dumps),
    )
    assert sorted(map(tuple, loading.reprocess_failed(store, *folders).collect())) == [
        ("s1-eth1_in.pcap", "failed", "loaded", 2),
        ("s1-eth1_in.txt", None, "loaded", 1),
        ("s9-eth1_in.txt", "failed", "skipped", 0),
    ]
    assert loading.reprocess_failed(store, *folders).collect() == [
        ("s9-eth1_in.txt", "skipped", "skipped", 0)
    ]
    assert store.packets().count() == 3
    assert store.ingest_log().count() == len(log_rows) + 4


def test_converted_dumps_load_same_packets_as_source_captures(
    spark, site, store, tmp_path
):
    dump_dir = write_files(tmp_path / "dumps", {"s2-eth77_in.pcap.txt": "kept"})
    report = {
        row.capture_file: row
        for row in convert_captures(spark, site.capture_dir, dump_dir).collect()
    }
    assert set(report) == set(site.capture_outcomes) - {"s2-eth77_in.pcap"}
    assert (tmp_path / "dumps" / "s2-eth77_in.pcap.txt").read_text() == "kept"
    for name, outcome in site.capture_outcomes.items():
        if outcome.status == "loaded":
            lengths = [row["total_length"] for row in outcome.packets]
            assert report[name][1:] == (f"{name}.txt", len(lengths), sum(lengths))

    loading.load_dumps(store, dump_dir)
    expected = [
        {
            **row,
            "capture_file": row["capture_file"] + ".txt",
            "tcp_flags": row["tcp_flags"].partition(" ")[0],
        }
        for row in plain_ingest.packets_of(site.capture_outcomes)
    ]
    assert_same_rows(store.table("packets").drop("id"), expected)

    failed = [row for row in report.values() if row.dump_file is None]
    assert failed and sorted(
        convert_captures(spark, site.capture_dir, dump_dir).collect()
    ) == sorted(failed)


def test_packet_write_enables_concurrent_writers_to_avoid_sort(
    plain_session, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    write_parquet = DataFrameWriter.parquet
    writer_limits = []

    def record_writer_limit(writer, path):
        if "/rows/" in path:
            writer_limits.append(int(plain_session.conf.get(conf_key)))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_writer_limit)
    store = Store(plain_session, str(tmp_path / "store"))
    loading.import_packets(
        store,
        make_table_df(
            plain_session, "packets", [packet(1, "in"), packet(1, "out")] * 3
        ),
    )
    assert min(writer_limits) > 3 and plain_session.conf.get(conf_key) == "0"
    assert dict(store.packets().groupBy("capture_direction").count().collect()) == {
        "in": 3,
        "out": 3,
    }


def test_converted_dumps_are_written_and_read_back_in_small_batches(
    plain_session, small_batches_only, tmp_path, monkeypatch
):
    monkeypatch.setattr("hopscope.sources.folders.Workload.tasks", 1)
    captures = {
        f"s1-eth1_in_{number}.pcap": wire.pcap([UDP_FRAME] * 2_500)
        for number in range(40)
    }
    report_df = convert_captures(
        plain_session,
        write_files(tmp_path / "captures", captures),
        str(tmp_path / "dumps"),
    )
    assert [row.lines_written for row in report_df.collect()] == [2_500] * 40
    assert (
        sum(path.stat().st_size for path in (tmp_path / "dumps").iterdir()) > 4 * 2**20
    )
