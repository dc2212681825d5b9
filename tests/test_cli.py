import json

import pytest

from hopscope.cli import main, get_builtin_queries
from hopscope.sources.store import Store
from tests.support import wire
from tests.support.awkward import DIAMOND_TOPOLOGY, VALID_LINE
from tests.support.tables import write_files


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its JSON output records."""

    def run_command(*args, **options):
        result_dir = tmp_path_factory.mktemp("result") / "json"
        main(
            [
                *args,
                *(f"--{name}={value}" for name, value in options.items()),
                f"--json={result_dir}",
            ]
        )
        return [
            json.loads(line)
            for part in sorted(result_dir.glob("*.json"))
            for line in part.read_text().splitlines()
        ]

    return run_command


def test_end_to_end_from_raw_files_to_reports(spark, run, tmp_path):
    capture = wire.pcap([wire.ethernet(wire.ipv4(wire.udp()))] * 3)
    topology = write_files(
        tmp_path / "topology", {"lab.json": json.dumps({"topology": DIAMOND_TOPOLOGY})}
    )
    captures = write_files(
        tmp_path / "captures",
        {"s1-eth2_out.pcap": capture, "s1-eth3_out.pcap": capture[:-1]},
    )
    dumps = write_files(tmp_path / "dumps", {"s4-eth3_out.pcap.txt": VALID_LINE})
    store = tmp_path / "store"
    output = tmp_path / "reports"

    assert sorted(row["state"] for row in run("list-captures", captures=captures)) == [
        "damaged",
        "ok",
    ]
    assert (
        run("catalogue-topologies", topology=topology, output=tmp_path / "catalogue")[
            0
        ]["port_count"]
        == 10
    )
    assert (
        len(run("load", store=store, topology=topology, captures=captures, dumps=dumps))
        == 10
    )
    assert [row["reason"] for row in run("rejects", store=store)] == ["bad_capture"]
    assert [
        row["percent_of_total"]
        for row in run("query", "packets_per_port", tables=store)
    ] == [75.0, 25.0]

    write_files(tmp_path / "captures", {"s1-eth3_out.pcap": capture})
    assert [
        row["rows_loaded"]
        for row in run("reprocess", store=store, captures=captures, dumps=dumps)
    ] == [3]
    write_files(tmp_path / "dumps", {"s4-eth3_in.pcap.txt": VALID_LINE})
    assert [
        row["status"] for row in run("watch", "dumps", store=store, folder=dumps)
    ] == ["loaded"] * 4

    (tmp_path / "count.sql").write_text(
        "SELECT count(*) AS n FROM packets WHERE protocol = :protocol"
    )
    assert run(
        "sql", "--param", "protocol", "UDP", tables=store, file=tmp_path / "count.sql"
    ) == [{"n": 6}]
    [exported] = run("export", "--report=flowlet_count", tables=store, output=output)
    assert exported["folder"].endswith("/reports/flowlet_count")
    assert [path.name for path in output.glob("[!_]*")] == ["flowlet_count"]
    batch_summary = run("dumps-to-reports", store=store, dumps=dumps, output=output)
    assert {"report": "flowlet_count", "label": "all", "value": 2.0} in batch_summary
    assert len(list(output.glob("[!_]*"))) == 5

    Store(spark, str(store)).table("packets").write.parquet(str(tmp_path / "arrivals"))
    live_rows = run(
        "live",
        "packets_per_port",
        tables=store,
        folder=tmp_path / "arrivals",
        output=tmp_path / "live",
    )
    assert sum(row["packet_count"] for row in live_rows) == 7

    streaming_summary = run(
        "watch-reports",
        store=store,
        captures=captures,
        dumps=dumps,
        output=tmp_path / "dashboard",
    )
    assert sorted(streaming_summary, key=repr) == sorted(batch_summary, key=repr)
    with pytest.raises(SystemExit, match="1"):
        run("reprocess", "--full-flags", store=store, captures=captures, dumps=dumps)
    pseudonymized = run(
        "pseudonymize",
        f"--key-file={tmp_path / 'count.sql'}",
        tables=store,
        output=tmp_path / "shared",
    )
    assert len(pseudonymized) == 8 and "10.0.0.1" not in {
        row["src_ip"] for row in pseudonymized
    }


def test_maintenance_commands(run, store, tmp_path):
    files = {
        "s1-eth2_out.pcap": wire.pcap([wire.ethernet(wire.ipv4(wire.udp()))] * 3),
        "nameless.pcap": b"",
    }
    captures = write_files(tmp_path / "captures", files)
    [rejected] = run(
        "merge-captures",
        tables=store.root,
        captures=captures,
        output=tmp_path / "merged",
    )
    assert (
        rejected["reason"] == "bad_file_name"
        and (tmp_path / "merged/captures/s1_2023-11-14.pcapng").exists()
    )
    run("load-captures", store=store.root, captures=captures)
    after_compaction = run("compact", store=store.root)
    after_expiry = run("expire", store=store.root, days=0)
    assert after_compaction == after_expiry[:3] and len(after_expiry) == 6
    assert [
        (row["tier"], row["packet_count"]) for row in run("history", store=store.root)
    ] == [("history", 3)]


def test_invalid_topology_exits_with_error(run, tmp_path):
    topology = write_files(tmp_path / "topology", {"cut.json": "{"})
    with pytest.raises(SystemExit, match="1"):
        run(
            "load",
            store=tmp_path / "store",
            topology=topology,
            captures=tmp_path,
            dumps=tmp_path,
        )


def test_settings_are_passed_to_query(run, sample_dir):
    assert [
        row["rank"]
        for row in run("query", "top_talkers", "--set", "k", "1", tables=sample_dir)
    ] == [1, 1]
    settings = (
        "--set",
        "where",
        "protocol = 'UDP'",
        "--set",
        "after",
        "[9.5, 0]",
        "--set",
        "page_size",
        "3",
    )
    page = run("query", "packet_browse", *settings, tables=sample_dir)
    assert [(row["protocol"], row["timestamp_seconds"] >= 9.5) for row in page] == [
        ("UDP", True)
    ] * 3
    all_flows = run(
        "query", "distinct_flows", "--set", "src_ip", "null", tables=sample_dir
    )
    assert len({row["src_ip"] for row in all_flows}) > 1


@pytest.mark.parametrize(
    "setting, complaint",
    [(["size", "3"], "no setting size"), (["protocols", "udp"], "like [")],
)
def test_invalid_setting_exits_with_error(run, sample_dir, capsys, setting, complaint):
    with pytest.raises(SystemExit, match="1"):
        run("query", "protocol_filter", "--set", *setting, tables=sample_dir)
    assert complaint in capsys.readouterr().err


def test_help_describes_every_builtin_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in get_builtin_queries().values())
