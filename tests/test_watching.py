"""Tests for folder watching and incrementally updated store reports."""

import json
import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hopscope.ingest import loading, receipts
from hopscope.ingest.compaction import compact_store
from hopscope.ingest.retention import expire_packets
from hopscope.operators.reports import build_report_digest, run_reports
from hopscope.sources.store import LoadOptions, Store
from hopscope.streaming import live, watch
from hopscope.streaming.dashboard import Dashboard, watch_and_update_reports
from hopscope.streaming.running import read_packet_stream
from tests.support import wire
from tests.support.awkward import VALID_LINE, NOON
from tests.support.site import assert_store_matches, get_file_mtimes, crash_after
from tests.support.tables import (
    assert_same_rows,
    packet,
    collect_rows,
    read_stored_rows,
    make_table_df,
    write_files,
)

UDP_FRAME = wire.ethernet(wire.ipv4(wire.udp()))


def start_watch(store, tmp_path, folders, **options):
    folders = {
        kind: write_files(tmp_path / kind, files) for kind, files in folders.items()
    }
    return watch.watch_folders(store, folders, str(tmp_path / "checkpoint"), **options)


def build_capture_receipt(file_name, outcome):
    rows = outcome.packets
    first_row = (outcome.packets or [{}])[0]
    timestamps = [row["timestamp_seconds"] for row in rows]
    return first_row | {
        "capture_file": file_name,
        "status": outcome.status,
        "port_id": first_row.get("src_port_id") or first_row.get("dst_port_id"),
        "packet_count": len(rows),
        "total_bytes": sum(row["total_length"] or 0 for row in rows),
        "payload_bytes": sum(row["payload_length"] or 0 for row in rows),
        "first_ts": min(timestamps, default=None),
        "last_ts": max(timestamps, default=None),
    }


@pytest.mark.parametrize("kind", ["dumps", "captures"])
def test_watched_files_load_exactly_once(site, store, tmp_path, monkeypatch, kind):
    files, outcomes = (
        (site.dumps, site.dump_outcomes)
        if kind == "dumps"
        else (site.captures, site.capture_outcomes)
    )

    def run_watcher(new_files):
        start_watch(
            store, tmp_path, {kind: new_files}, files_per_batch=8
        ).awaitTermination()

    initial_files, replayed_files, late_files = (
        dict(list(files.items())[start::3]) for start in range(3)
    )
    run_watcher(initial_files)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Store, "commit", crash_after(Store.commit))
        run_watcher(replayed_files)
    write_files(tmp_path / kind, late_files)
    for name in late_files:
        os.utime(tmp_path / kind / name, (86_400, 86_400))
    run_watcher({})
    assert_store_matches(store, outcomes)
    assert store.ingest_log().count() == len(outcomes)

    expected = [build_capture_receipt(*item) for item in outcomes.items()]
    assert_same_rows(receipts.summarize_file_statuses(store), expected)
    assert_same_rows(
        receipts.summarize_files(store),
        [row for row in expected if row["packet_count"]],
    )


def test_sweep_loads_hidden_files_and_batches_skip_folder_listing(
    store, tmp_path, monkeypatch
):
    listing_calls = []
    original_listing = watch.folder_listing
    monkeypatch.setattr(
        watch,
        "folder_listing",
        lambda *args: listing_calls.append(1) or original_listing(*args),
    )
    capture = wire.pcap([UDP_FRAME])
    visible_files = dict.fromkeys(["s1-eth1_in_1.pcap", "s1-eth1_in_2.pcap"], capture)
    start_watch(
        store, tmp_path, {"captures": visible_files}, files_per_batch=1
    ).awaitTermination()
    assert (len(store.loads()), len(listing_calls)) == (2, 1)

    hidden_files = {"captures": {"_s1-eth1_in_3.pcap": capture}}
    watcher = start_watch(
        store, tmp_path, hidden_files, interval="1 hour", sweep_seconds=1
    )
    deadline = time.monotonic() + 120
    while len(store.loads()) < 3 and time.monotonic() < deadline:
        assert not watcher.awaitTermination(0.2)
    assert len(store.loads()) == 3
    watcher.stop()
    assert sorted(row.file_name for row in store.ingest_log().collect()) == [
        "_s1-eth1_in_3.pcap",
        *visible_files,
    ]


def test_retry_and_watch_reuse_initial_clock_and_flag_options(store, tmp_path):
    line = "1 0.5 10.0.0.1 → 10.0.0.2 TCP 74 40000 → 5001 [SYN, ACK] Seq=0 SACK_PERM=1"
    initial_captures = {
        "s1-eth1_in.pcap": wire.pcap([b"too short", UDP_FRAME], times=[0, 700]),
        "s1-eth2_in.pcap": wire.pcap([UDP_FRAME] * 2, times=[1, 2])[:-1],
        "s9-eth1_in.pcap": wire.pcap([UDP_FRAME], times=[3]),
    }
    folders = write_files(tmp_path / "captures", initial_captures), write_files(
        tmp_path / "dumps", {}
    )
    loading.load_folders(
        store, *folders, LoadOptions(full_flags=True, global_clock=True)
    )
    write_files(
        tmp_path / "captures", {"s1-eth2_in.pcap": wire.pcap([UDP_FRAME], times=[100])}
    )
    with pytest.raises(loading.ConflictingOptions):
        loading.reprocess_failed(store, *folders, LoadOptions())
    loading.reprocess_failed(store, *folders)
    late = {
        "captures": {"s1-eth3_in.pcap": wire.pcap([UDP_FRAME], times=[950])},
        "dumps": {"s1-eth1_out.txt": line},
    }
    start_watch(store, tmp_path, late).awaitTermination()
    assert sorted(receipts.summarize_file_jobs(store).collect()) == [
        ("s1-eth1_in.pcap", "load", 1, 0.0, 0.0, 0, 0),
        ("s1-eth1_out.txt", "watch", 1, 0.5, 0.5, 1, 1),
        ("s1-eth2_in.pcap", "retry", 1, -0.0006, -0.0006, 0, 0),
        ("s1-eth3_in.pcap", "watch", 1, 0.00025, 0.00025, 0, 0),
    ]


def test_live_report_excludes_rejects_and_uncommitted_loads(
    spark, site, store, tmp_path
):
    def run_live_report():
        topology_dfs = store.table("ports"), store.table("switches")
        packets_df = read_packet_stream(spark, f"{store.root}/rows")
        live_report = live.live_packets_per_port(
            packets_df, *topology_dfs, str(tmp_path / "out")
        )
        live_report.start().awaitTermination()
        return live_report.read()

    start_watch(store, tmp_path, {"dumps": site.dumps}).awaitTermination()
    store.stage(make_table_df(spark, "packets", [packet()] * 5))
    assert not store.rejects().isEmpty()
    for _ in range(2):
        assert_same_rows(
            run_live_report(),
            collect_rows(run_reports(store.table)["packets_per_port"]),
        )
        loading.load_captures(store, site.capture_dir)


def test_dashboard_reflects_replaced_files_and_recovers_from_crash(
    spark, awkward_dir, store, tmp_path, monkeypatch
):
    def ingest_files(captures, dumps):
        folders = write_files(tmp_path / "captures", captures), write_files(
            tmp_path / "dumps", dumps
        )
        watch_and_update_reports(store, *folders, output_dir).awaitTermination()

    def assert_reports(expected):
        for name, report_df in Dashboard(store, output_dir).read().items():
            assert_same_rows(report_df, expected[name])

    def collect_batch_reports():
        return {
            name: collect_rows(report_df)
            for name, report_df in run_reports(store.table).items()
        }

    output_dir = str(tmp_path / "reports")
    flow = {"dst_ip": "10.9.9.9", "payload_length": 7}
    flowlet = [
        packet(
            2,
            timestamp_seconds=900 + n / 25,
            capture_file=f"s1-eth2_out_{n}.txt",
            **flow,
        )
        for n in range(3)
    ]
    packet_to_remove = packet(3, dst_ip="10.8.8.8", capture_file="s1-eth3_out.txt")
    initial_packets = [
        *read_stored_rows(awkward_dir, "packets"),
        *flowlet,
        packet_to_remove,
    ]
    loading.import_packets(store, make_table_df(spark, "packets", initial_packets))
    ingest_files(
        {
            "s1-eth2_out_a.pcap": wire.pcap([UDP_FRAME]),
            "s1-eth2_out_b.pcap": b"no capture",
        },
        {},
    )
    assert_reports(before := collect_batch_reports())

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Dashboard, "_update_flows", crash_after(lambda *_: None))
        ingest_files({}, {"s1-eth2_out_1.txt": f"{VALID_LINE}\nrejected"})
    assert_reports(before)
    loading.load_dumps(
        store,
        write_files(tmp_path / "by_hand", {"s1-eth2_out_2.txt": VALID_LINE}),
        replace=True,
    )
    ingest_files({}, {"s1-eth3_out.txt": ""})
    assert_reports(after := collect_batch_reports())
    assert all(
        before[name] != after[name]
        for name in ("packets_per_port", "link_throughput", "distinct_flows")
    )


def test_replace_mode_compares_file_contents_across_watchers(
    store, tmp_path, monkeypatch
):
    def ingest_and_count(line_count):
        start_watch(
            store,
            tmp_path,
            {"dumps": {name: f"{VALID_LINE}\n" * line_count}},
            replace=True,
        ).awaitTermination()
        return store.packets().count()

    name = "s1-eth1_in.txt"
    previous_watch_dir = tmp_path / "earlier"
    previous_watch_dir.mkdir()
    start_watch(
        store, previous_watch_dir, {"dumps": {name: VALID_LINE}}
    ).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Store, "commit", crash_after(Store.commit))
        ingest_and_count(3)
    mtimes_before = get_file_mtimes(store)
    assert ingest_and_count(3) == 3 and get_file_mtimes(store) == mtimes_before
    assert ingest_and_count(2) == 2
    assert [
        row.rows_loaded for row in store.ingest_log().orderBy("load").collect()
    ] == [1, 3, 2]

    monkeypatch.setattr(
        watch,
        "without_unchanged",
        lambda *_: pytest.fail("an untouched file was read again"),
    )
    start_watch(store, tmp_path, {"dumps": {}}, replace=True).awaitTermination()


def test_watcher_reselects_files_after_conflicting_concurrent_load(
    store, tmp_path, monkeypatch
):
    def store_after_concurrent_load(*args):
        if not store.loads():
            loading.load_dumps(
                store, write_files(tmp_path / "by_hand", {"s1-eth1_in.txt": VALID_LINE})
            )
        return loading.store_delivery(*args)

    monkeypatch.setattr(watch, "store_delivery", store_after_concurrent_load)
    dumps = dict.fromkeys(["s1-eth1_in.txt", "s1-eth2_in.txt"], VALID_LINE)
    start_watch(store, tmp_path, {"dumps": dumps}).awaitTermination()
    assert sorted(store.ingest_log().select("file_name", "loaded_by").collect()) == [
        *zip(dumps, ["load", "watch"])
    ]
    assert store.packets().select("id").distinct().count() == 2


def test_later_batches_skip_files_committed_by_concurrent_load(
    store, tmp_path, monkeypatch
):
    dumps = dict.fromkeys(["s1-eth2_in.txt", "s1-eth3_in.txt"], VALID_LINE)

    def store_after_concurrent_load(snapshot, delivery, *args):
        if store.loads() == [1]:
            (pending_file,) = dumps.keys() - {
                delivery["dumps"].listing.first().file_name
            }
            loading.load_dumps(
                store, write_files(tmp_path / "by_hand", {pending_file: VALID_LINE})
            )
        return loading.store_delivery(snapshot, delivery, *args)

    loading.load_dumps(
        store, write_files(tmp_path / "first", {"s1-eth1_in.txt": VALID_LINE})
    )
    monkeypatch.setattr(watch, "store_delivery", store_after_concurrent_load)
    start_watch(store, tmp_path, {"dumps": dumps}, files_per_batch=1).awaitTermination()
    assert [row.loaded_by for row in store.ingest_log().orderBy("load").collect()] == [
        "load",
        "load",
        "watch",
    ]
    assert store.packets().select("id").distinct().count() == 3


def test_dashboard_updates_incrementally_after_compaction_and_rebuilds_after_expiry(
    spark, store, tmp_path
):
    def load_dump(name, line_count):
        loading.load_dumps(
            store,
            write_files(tmp_path / name, {name: f"{VALID_LINE}\n" * line_count}),
            replace=True,
        )

    def assert_refresh_matches_batch():
        dashboard.refresh()
        expected_df = build_report_digest(run_reports(store.table))
        assert_same_rows(
            build_report_digest(dashboard.read()), collect_rows(expected_df)
        )

    dashboard = Dashboard(store, str(tmp_path / "reports"))
    load_dump("s1-eth2_out.txt", 3)
    load_dump("s1-eth3_out.txt", 1)
    dashboard.refresh()
    compact_store(store)
    load_dump("s1-eth2_out.txt", 2)
    assert_refresh_matches_batch()
    arrivals_df = spark.createDataFrame(
        [("s1-eth3_out.txt", NOON)], "file_name string, arrived_at timestamp_ntz"
    )
    expire_packets(store, timedelta(1), arrivals=arrivals_df)
    assert_refresh_matches_batch()
    updates = {
        path.stem: json.loads(path.read_text())["anew"]
        for path in tmp_path.glob("reports/*/updates/*.json")
    }
    assert (
        updates == {"2": True, "3": False, "4": True} and store.packets().count() == 2
    )


def test_retry_reads_only_its_own_load_partition(store, tmp_path):
    captures = {"s1-eth1_in.pcap": wire.pcap([UDP_FRAME]), "s1-eth2_in.pcap": b""}
    folders = write_files(tmp_path / "captures", captures), write_files(
        tmp_path / "dumps", {}
    )
    loading.load_folders(store, *folders)
    write_files(tmp_path / "captures", {"s1-eth2_in.pcap": wire.pcap([UDP_FRAME])})
    input_files = loading.reprocess_failed(store, *folders).inputFiles()
    assert {Path(file).parents[2].name for file in input_files if "/rows/" in file} == {
        "load=2"
    }


def test_checkpoint_tracks_single_source_path_for_many_files(store, tmp_path):
    dumps = {f"s1-eth1_in_{i}.txt": VALID_LINE for i in range(50)}
    for _ in range(2):
        start_watch(store, tmp_path, {"dumps": dumps}).awaitTermination()
    source_log = "".join(
        log.read_text() for log in tmp_path.glob("checkpoint/**/sources/0/[0-9]*")
    )
    assert source_log.count('"path"') == 1
    assert sorted(row.file_name for row in store.ingest_log().collect()) == sorted(
        dumps
    )


def test_running_watcher_loads_file_added_after_start(store, tmp_path):
    watcher = start_watch(store, tmp_path, {"dumps": {}}, interval="1 second")
    write_files(tmp_path, {"draft": VALID_LINE})
    (tmp_path / "draft").rename(tmp_path / "dumps" / "s1-eth1_in.txt")
    deadline = time.monotonic() + 120
    while not store.loads() and time.monotonic() < deadline:
        assert not watcher.awaitTermination(0.2)
    watcher.stop()
    assert store.packets().count() == 1


def test_batch_handles_files_modified_or_deleted_after_discovery(
    spark, store, tmp_path
):
    captures = dict.fromkeys(
        ["s1-eth1_in.pcap", "s1-eth2_in.pcap"], wire.pcap([UDP_FRAME])
    )
    folder = "file:" + write_files(tmp_path / "captures", captures)
    watch.FileArrivalLog(
        spark, {"captures": folder}, f"{tmp_path}/checkpoint/arrivals", 10
    ).look()
    (tmp_path / "captures" / "s1-eth2_in.pcap").unlink()
    start_watch(
        store, tmp_path, {"captures": {"s1-eth1_in.pcap": wire.pcap([UDP_FRAME] * 3)}}
    ).awaitTermination()
    assert store.ingest_log().select("file_name", "rows_loaded").collect() == [
        ("s1-eth1_in.pcap", 3)
    ]


def test_empty_hidden_and_regular_files_are_ingested_in_one_load(store, tmp_path):
    dumps = {
        "s1-eth1_in.txt": VALID_LINE,
        "s1-eth2_in.txt": "",
        "_s1-eth3_in.txt": VALID_LINE,
    }
    start_watch(store, tmp_path, {"dumps": dumps}, replace=True).awaitTermination()
    assert store.loads() == [1] and store.ingest_log().count() == 3
