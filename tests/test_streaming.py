from collections import Counter, defaultdict
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hopscope.ingest.compaction import compact_store
from hopscope.operators.traffic import port_counts
from hopscope.queries import reports
from hopscope.schemas import ENDPOINT_COLUMNS, FLOW_KEY, INT, TEXT, build_schema
from hopscope.sources.store import Store
from hopscope.sources.tables import read_tables
from hopscope.streaming import live
from hopscope.streaming.running import StoreStream, read_packet_stream
from hopscope.streaming.upserts import UpsertTable
from tests.support.site import crash_after
from tests.support.tables import (
    assert_same_rows,
    packet,
    run_duckdb_query,
    read_stored_rows,
    make_table_df,
)

EDGE_PORTS = {1, 4, 8, 13}


def us_of(row):
    return int(Decimal(row["timestamp_seconds"] * 1e6).quantize(1, ROUND_HALF_UP))


def compute_volume(rows):
    return {
        "packet_count": len(rows),
        "total_bytes": sum(row["total_length"] or 0 for row in rows),
    }


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, row in pairs:
        groups[key].append(row)
    return groups


@pytest.fixture(scope="module")
def packets(awkward_dir):
    return read_stored_rows(awkward_dir, "packets")


def commit_load(store, rows):
    store.commit(
        store.stage(make_table_df(store.spark, "packets", rows)),
        make_table_df(store.spark, "ingest_log", []),
    )


parametrize_stream_sources = pytest.mark.parametrize(
    "streamed", ["folder", "store"], indirect=True
)


@pytest.fixture
def streamed(spark, awkward_dir, tmp_path, request):
    """Run a live report over input batches, restarting the query for each and forcing a replay of the second."""

    def run_report(build_report, batches, *table_names):
        for batch_index, rows in enumerate(batches):
            if getattr(request, "param", "folder") == "store":
                commit_load(Store(spark, str(tmp_path / "in")), rows)
            else:
                make_table_df(spark, "packets", rows).write.parquet(
                    str(tmp_path / "in"), mode="append"
                )
            topology_dfs = read_tables(spark, awkward_dir, *table_names)
            report = build_report(
                read_packet_stream(spark, str(tmp_path / "in")),
                *topology_dfs,
                str(tmp_path / "out"),
            )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    replace(
                        report, sink=crash_after(report.sink)
                    ).start().awaitTermination()
            report.start().awaitTermination()
        return report.read()

    return run_report


def split_into_thirds(rows):
    return [rows[start::3] for start in range(3)]


@parametrize_stream_sources
def test_live_packets_per_port(streamed, packets, awkward_dir):
    result_df = streamed(
        live.live_packets_per_port, split_into_thirds(packets), "ports", "switches"
    )
    assert_same_rows(
        result_df, run_duckdb_query(awkward_dir, reports.PACKETS_PER_PORT_SQL)
    )


@parametrize_stream_sources
def test_live_link_throughput(streamed, packets, awkward_dir):
    result_df = streamed(
        live.live_link_throughput,
        split_into_thirds(packets),
        "links",
        "ports",
        "switches",
    )
    assert_same_rows(
        result_df, run_duckdb_query(awkward_dir, reports.LINK_THROUGHPUT_SQL)
    )


@parametrize_stream_sources
def test_live_top_talkers(streamed, packets):
    groups = group_by_key(
        ((us_of(row) // 10**7 * 10 - offset, row["src_ip"]), row)
        for row in packets
        for offset in (0, 10, 20)
    )
    expected, ranks = [], Counter()
    for (window_start, src_ip), rows in sorted(
        groups.items(), key=lambda item: (-len(item[1]), item[0])
    ):
        ranks[window_start] += 1
        if ranks[window_start] <= 10:
            expected.append(
                {
                    "window_start": window_start,
                    "rank": ranks[window_start],
                    "src_ip": src_ip,
                    **compute_volume(rows),
                }
            )
    assert_same_rows(
        streamed(live.live_top_talkers, split_into_thirds(packets)), expected
    )


@parametrize_stream_sources
def test_live_flowlets(streamed, packets):
    outbound = (row for row in packets if row["capture_direction"] == "out")
    expected = []
    for flow_key, rows in group_by_key(
        (tuple(row[name] for name in FLOW_KEY), row) for row in outbound
    ).items():
        rows.sort(key=us_of)
        boundaries = [
            index
            for index in range(1, len(rows))
            if us_of(rows[index]) - us_of(rows[index - 1]) > 50_000
        ]
        for start, end in (
            zip([0, *boundaries], [*boundaries, len(rows)])
            if None not in flow_key
            else ()
        ):
            time_range = {
                "start_us": us_of(rows[start]),
                "end_us": us_of(rows[end - 1]),
            }
            expected.append(
                {**rows[start], **time_range, **compute_volume(rows[start:end])}
            )
    assert_same_rows(streamed(live.live_flowlets, split_into_thirds(packets)), expected)


def test_late_packet_merges_two_flowlets(streamed):
    batches = [
        [packet(timestamp_seconds=seconds) for seconds in batch]
        for batch in ([0.1, 0.2], [0.15], [0.06])
    ]
    result_df = streamed(live.live_flowlets, batches)
    assert result_df.select("start_us", "end_us", "packet_count").collect() == [
        (60_000, 200_000, 4)
    ]


def corrupt_files(files):
    """Overwrite files with invalid data so the test fails if a batch reads them."""
    assert [path.write_bytes(b"spoiled") for path in files]


def test_single_flow_batch_reads_only_its_bucket(streamed, tmp_path):
    streamed(live.live_flowlets, [[packet()]])
    [flow_bucket] = [path.name for path in tmp_path.glob("out/batch=*/bucket=*")]
    streamed(live.live_flowlets, [[packet(src_l4_port=port) for port in range(40)]])
    corrupt_files(
        path
        for path in tmp_path.glob("out/batch=*/*/*.parquet")
        if path.parent.name != flow_bucket
    )
    streamed(live.live_flowlets, [[packet(timestamp_seconds=0.01)]])
    [output_file] = tmp_path.glob("out/batch=2.*/*/*.parquet")
    assert pq.read_table(output_file)["packet_count"].to_pylist() == [2]


def test_traffic_trend_uses_no_state_store_and_skips_stored_frames_for_new_file(
    streamed, tmp_path
):
    streamed(
        live.live_traffic_trend,
        [[packet(capture_file=f"old {index}") for index in range(99)]],
    )
    corrupt_files(tmp_path.glob("out/frames/*/*/*.parquet"))
    assert streamed(
        live.live_traffic_trend, [[packet(capture_file="new")]]
    ).collect() == [(0, "out", 100, 10_000)]
    assert not (tmp_path / "out" / "checkpoint" / "state").exists()


@parametrize_stream_sources
def test_live_traffic_trend_deduplicates_frames(streamed, packets):
    dedup_columns = (
        "capture_file",
        "packet_number",
        "timestamp_seconds",
        "capture_direction",
        "total_length",
    )
    unique_frames = {
        tuple(row[name] for name in dedup_columns): row for row in packets
    }.values()
    groups = group_by_key(
        ((us_of(row) // 10**6, row["capture_direction"]), row) for row in unique_frames
    )
    expected = [
        {**rows[0], "bucket_start": second, **compute_volume(rows)}
        for (second, _), rows in groups.items()
    ]
    assert_same_rows(
        streamed(live.live_traffic_trend, [packets[::2], packets[::3], packets]),
        expected,
    )


@parametrize_stream_sources
def test_live_unanswered_syns(streamed, packets):
    syns = [
        row
        for row in packets
        if row["protocol"] == "TCP" and row["tcp_flags"].startswith("[SYN")
    ]
    syn_ack_times = group_by_key(
        (
            (
                row["src_port_id"],
                row["dst_ip"],
                row["src_ip"],
                row["dst_l4_port"],
                row["src_l4_port"],
            ),
            us_of(row),
        )
        for row in syns
        if row["capture_direction"] == "out" and row["ack"] is not None
    )
    requests = {
        ((row["dst_port_id"], *(row[name] for name in ENDPOINT_COLUMNS)), us_of(row))
        for row in syns
        if row["capture_direction"] == "in"
        and row["ack"] is None
        and row["dst_port_id"] in EDGE_PORTS
    }
    expected = [
        dict(zip(["port_id", *ENDPOINT_COLUMNS], key), syn_us=syn_us)
        for key, syn_us in requests
        if None not in key
        and not any(
            0 <= syn_ack_us - syn_us <= 10**6 for syn_ack_us in syn_ack_times[key]
        )
    ]
    assert_same_rows(
        streamed(
            live.live_unanswered_syns, split_into_thirds(packets), "ports", "links"
        ),
        expected,
    )


def test_late_arriving_syn_ack_retracts_alert(streamed):
    def make_syn(port, seconds):
        return packet(
            1, "in", src_l4_port=port, tcp_flags="[SYN]", timestamp_seconds=seconds
        )

    def make_syn_ack(port, seconds):
        reverse_flow = {
            "src_ip": "10.0.0.2",
            "dst_ip": "10.0.0.1",
            "src_l4_port": 5001,
            "dst_l4_port": port,
        }
        return packet(
            1,
            "out",
            tcp_flags="[SYN,",
            ack=1,
            timestamp_seconds=seconds,
            **reverse_flow,
        )

    requests = [make_syn(port, 0.5) for port in (1, 2, 3, 4)]
    batches = [
        [make_syn_ack(1, 0.5)],
        requests,
        [make_syn_ack(2, 1.5), make_syn_ack(3, 1.500001), make_syn_ack(4, 0.499999)],
    ]
    alerts_df = streamed(live.live_unanswered_syns, batches, "ports", "links")
    assert sorted(row.src_l4_port for row in alerts_df.collect()) == [3, 4]


def test_store_stream_scans_loads_natively_and_skips_compaction_commits(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    stream = StoreStream(store)
    commits_df = spark.range(9).toDF("number")
    commit_load(store, [packet(1)])
    compact_store(store)
    commit_load(store, [packet(2), packet(3, "in")])
    first_batch_df = port_counts(
        stream.packets(commits_df.filter("number IN (1, 2, 3)"), 0)
    )
    second_batch_df = port_counts(
        stream.packets(commits_df.filter("number IN (2, 3)"), 1).filter(
            "total_length > 0"
        )
    )
    assert sorted(first_batch_df.collect()) == [
        (1, 1),
        (2, 1),
    ] and second_batch_df.collect() == [(2, 1)]
    plan = spark._jvm.PythonSQLUtils.explainString(
        second_batch_df._jdf.queryExecution(), "formatted"
    )
    assert "Arrow" not in plan and "Python" not in plan
    assert (
        "GreaterThan(total_length,0)" in plan
        and "EqualTo(capture_direction,out)" in plan
    )
    assert (
        "ReadSchema: struct<total_length:int,capture_direction:string,src_port_id:bigint>"
        in plan
    )


def test_stream_does_not_modify_session_config(spark, streamed):
    original_conf = spark.conf.getAll
    streamed(live.live_packets_per_port, [[packet()]], "ports", "switches")
    assert spark.conf.getAll == original_conf


def test_upserts_use_tiered_compaction(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        build_schema(key=TEXT, value=INT),
        ["key"],
        ["key"],
        max_changes=1,
    )
    batches = [
        {"a": 1, "b": 1, "x": None},
        {"a": 2},
        {"b": None, "c": 1},
        {"c": None, "d": 1},
        {"b": 5},
        {"a": None},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(
            spark.createDataFrame(rows, "key string, value int, removed boolean"),
            batch_id,
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert {Path(file).parents[1].stem for file in table.read().inputFiles()} == {
        "batch=3.2",
        "batch=5.1",
    }


def test_uncommitted_upsert_is_not_visible_and_replay_is_idempotent(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), build_schema(key=TEXT, value=INT), ["key"]
    )
    table.upsert(spark.sql("SELECT 'a' AS key, 1 AS value"), 0)
    table.upsert(spark.sql("SELECT 'b' AS key, 2 AS value"), 1)
    next(tmp_path.glob("batch=1*/_SUCCESS")).unlink()
    assert table.read().collect() == [("a", 1)]
    for _ in range(2):
        table.upsert(spark.sql("SELECT 'b' AS key, 2 AS value"), 1)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]
