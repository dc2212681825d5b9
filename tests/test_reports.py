"""Tests for the dashboard reports, using ten packets with hand-computed expected results."""

import json
from functools import partial

import pytest
from pyspark.errors import PySparkException

from hopscope.operators import flowlets, flows, reports, traffic
from hopscope.sources.tables import read_table
from tests.support.tables import packet, make_table_df, write_tables

REPLY = {
    "src_ip": "10.0.0.2",
    "dst_ip": "10.0.0.1",
    "src_l4_port": 5001,
    "dst_l4_port": 40000,
}
DATAGRAM = {"protocol": "UDP", "src_l4_port": 6000, "dst_l4_port": 6001}
PING = {"protocol": "ICMP", "src_l4_port": None, "dst_l4_port": None}
# Fields: timestamp, flow overrides, direction, port, frame bytes and payload bytes.
OBSERVED_PACKETS = [
    (0.00, {}, "in", 1, 100, 34),
    (0.00, {}, "out", 2, 100, 34),
    (0.01, {}, "in", 3, 100, 34),
    (0.05, {}, "out", 2, 200, 134),
    (0.15, {}, "out", 2, 300, 234),
    (0.20, {}, "out", 6, 400, 334),
    (0.25, REPLY, "out", 3, 66, 0),
    (0.50, REPLY, "out", 1, 66, 0),
    (0.60, DATAGRAM, "out", 2, None, 9),
    (1.00, PING, "out", 2, 98, None),
]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("ten"),
        packets=[
            packet(
                port,
                direction,
                timestamp_seconds=timestamp,
                total_length=frame_bytes,
                payload_length=payload_bytes,
                **flow,
            )
            for timestamp, flow, direction, port, frame_bytes, payload_bytes in OBSERVED_PACKETS
        ],
        switches=[(1, "s1"), (2, "s2"), (3, "s3")],
        ports=[(1, 1, 1), (2, 1, 2), (3, 2, 1), (6, 1, 3), (7, 3, 1)],
        links=[
            (1, 1, 1, "host-switch", None),
            (2, 2, 3, "switch-switch", 4),
            (4, 6, 7, "switch-switch", 4),
        ],
    )
    return partial(read_table, spark, data_dir)


def test_all_reports_return_expected_rows_in_order(table):
    assert {name: df.collect() for name, df in reports.run_reports(table).items()} == {
        "packets_per_port": [
            ("s1", 2, 5, 62.5),
            ("s1", 1, 1, 12.5),
            ("s1", 3, 1, 12.5),
            ("s2", 1, 1, 12.5),
        ],
        "link_throughput": [
            (2, "s1", "s2", "switch-switch", 798, 0.0, 1.0, 798.0, 6.38),
            (1, "s1", "s1", "host-switch", 166, 0.0, 0.5, 332.0, 2.66),
            (4, "s1", "s3", "switch-switch", 400, 0.2, 0.2, None, None),
        ],
        "distinct_flows": [("10.0.0.1", "10.0.0.2", 40000, 5001, "TCP", 6, 1200)],
        "flowlet_count": [(6,)],
        "average_payload": [("in", 34.0), ("out", 106.4286)],
    }


def test_inbound_packets_per_port(table):
    result_df = traffic.packets_per_port(
        table("packets"), table("ports"), table("switches"), direction="in"
    )
    assert result_df.collect() == [("s1", 1, 1, 50.0), ("s2", 1, 1, 50.0)]


def test_distinct_flows_filters_by_port_and_direction(table):
    result_df = flows.distinct_flows(table("packets"), port_id=3, direction="out")
    assert result_df.collect() == [("10.0.0.2", "10.0.0.1", 5001, 40000, "TCP", 1, 66)]


@pytest.mark.parametrize(
    "exact, starts", [(False, [2, 5, 6, 7, 8, 9]), (True, [2, 5, 7, 8, 9])]
)
def test_gap_equal_to_threshold_splits_flowlet_only_in_floating_point(
    table, exact, starts
):
    marked_df = flowlets.mark_flowlet_starts(table("packets"), exact=exact)
    assert (
        sorted(row.id for row in marked_df.filter("is_new_flowlet = 1").collect())
        == starts
    )
    assert flowlets.flowlet_count(table("packets"), exact=exact).first()[0] == len(
        starts
    )


def test_per_switch_flowlets_ignore_packets_at_other_hops(spark, table):
    rows = [
        packet(port, timestamp_seconds=timestamp)
        for port, timestamp in ((2, 0.0), (3, 0.04), (2, 0.08))
    ]
    packets_df = flowlets.get_forwarded_packets(
        make_table_df(spark, "packets", rows), table("ports"), table("switches")
    )
    assert flowlets.flowlet_count(packets_df).first()[0] == 1
    assert flowlets.flowlet_count(packets_df, by=["switch_name"]).first()[0] == 3
    assert (
        flowlets.mark_flowlet_starts(packets_df, by=["switch_name"])
        .filter("is_new_flowlet = 1")
        .count()
        == 3
    )


def test_flowlet_count_handles_time_slice_boundaries_and_extreme_timestamps(spark):
    timestamps = [
        -1e300,
        -0.01,
        0.01,
        15.97,
        16.01,
        31.9,
        32.0,
        1e18,
        1e18,
        1e300,
        2e300,
    ]
    packets_df = make_table_df(
        spark,
        "packets",
        [packet(timestamp_seconds=timestamp) for timestamp in timestamps],
    )
    assert flowlets.flowlet_count(packets_df).first()[0] == 8


def test_pagination_returns_each_matching_packet_once(table):
    fetch_page = partial(
        traffic.packet_browse,
        *map(table, ["packets", "ports", "switches"]),
        "protocol = 'TCP'",
    )
    packet_ids, cursor = [], (0.0, 1)
    while page := fetch_page(after=cursor, page_size=3).collect():
        packet_ids += [row.id for row in page]
        cursor = page[-1].timestamp_seconds, page[-1].id
    assert packet_ids == [2, 3, 4, 5, 6, 7, 8]


def _records(output_dir):
    return [
        json.loads(line)
        for path in sorted(output_dir.glob("*.json"))
        for line in path.read_text().splitlines()
    ]


def test_export_preserves_order_and_nulls_and_overwrites_only_on_success(
    spark, table, tmp_path
):
    def read_export():
        return _records(tmp_path / "links")

    report_df = reports.run_reports(table, ["link_throughput"])["link_throughput"]
    expected = [row.asDict() for row in report_df.collect()]
    reports.export_reports(spark, {"links": report_df.limit(1)}, str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        reports.export_reports(
            spark,
            {"links": report_df.selectExpr("raise_error('stopped') AS a")},
            str(tmp_path),
        )
    assert read_export() == expected[:1]
    reports.export_reports(spark, {"links": report_df}, str(tmp_path))
    assert read_export() == expected and spark.read.json(
        str(tmp_path / "links")
    ).count() == len(expected)


def test_decimals_are_exported_as_json_numbers(spark, tmp_path):
    reports.write_json(
        spark.sql("SELECT 1.50 AS `a.b`, '→' AS text"), str(tmp_path / "out")
    )
    assert _records(tmp_path / "out") == [{"a.b": 1.5, "text": "→"}]


def test_hosts_is_an_alias_for_end_hosts(spark, sample_dir):
    join_sql = "SELECT count(*) FROM hosts JOIN end_hosts USING (id, name)"
    count = reports.sql_query(
        spark, partial(read_table, spark, sample_dir), join_sql
    ).first()[0]
    assert count == read_table(spark, sample_dir, "end_hosts").count() > 0


def test_query_parameters_prevent_sql_injection(spark, table):
    count_by_protocol = partial(
        reports.sql_query,
        spark,
        table,
        "SELECT count(*) FROM packets WHERE protocol = :name",
    )
    assert count_by_protocol({"name": "UDP"}).first()[0] == 1
    assert count_by_protocol({"name": "x' OR '1' = '1"}).first()[0] == 0
