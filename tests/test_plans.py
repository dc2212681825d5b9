"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from hopscope.ingest.conversion import build_dump_chunks
from hopscope.ingest.screening import (
    validate_captures,
    validate_dump_files,
    validate_dump_lines,
)
from hopscope.operators.integrity import mark_deduplicated
from hopscope.operators.tcp import count_tcp_retransmissions
from hopscope.plans.lineage import scratch_table
from hopscope.queries import (
    addresses,
    captures,
    estimates,
    flows,
    reports,
    tcp,
    topology,
    traffic,
)
from hopscope.sources.folders import list_files
from hopscope.sources.store import LoadOptions
from hopscope.sources.tables import read_table, read_tables

PACKET_QUERIES = [
    reports.packets_per_port,
    reports.link_throughput,
    reports.flowlet_count,
    reports.sql_query,
    traffic.protocol_mix,
    traffic.port_microbursts,
    flows.flowlet_marks,
    flows.flowlet_gap_sweep,
    tcp.tcp_handshakes,
    tcp.tcp_round_trips,
    tcp.switch_queue_delay,
    addresses.address_locations,
    estimates.approx_heavy_flows,
]


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("query", PACKET_QUERIES, ids=lambda query: query.__name__)
def test_no_nested_loop_joins_cartesian_products_or_python_udfs(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "NestedLoop|Cartesian|Python|InArrow|InPandas",
        plan_of(query(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query, pushed, columns",
    [
        (reports.packets_per_port, "EqualTo(capture_direction,out)", 2),
        (reports.link_throughput, "IsNotNull(total_length)", 4),
        (reports.distinct_flows, "EqualTo(src_ip,10.0.0.1)", 6),
        (reports.flowlet_count, "EqualTo(capture_direction,out)", 7),
        (reports.average_payload, "IsNotNull(payload_length)", 2),
        (traffic.protocol_filter, "In(protocol", 23),
    ],
)
def test_single_packet_scan_with_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of, query, pushed, columns
):
    scan_pattern = r"packets.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)"
    [(filters, schema)] = re.findall(scan_pattern, plan_of(query(spark, sample_dir)))
    assert pushed in filters and schema.count(":") == columns


def test_dump_lines_are_parsed_once_and_never_shuffled(spark, sample_dir, plan_of):
    lines_df = read_table(spark, sample_dir, "dump_lines").withColumnRenamed(
        "dump_file", "file_name"
    )
    plan = plan_of(
        validate_dump_lines(
            lines_df, *read_tables(spark, sample_dir, "ports", "switches")
        )
    )
    assert plan.count("regexp_replace(") == 1
    assert not re.search(r"\) Exchange\nInput .*line", plan)


def test_raw_bytes_are_never_shuffled_during_ingestion_or_conversion(
    spark, site, plan_of
):
    topology_dfs = read_tables(spark, site.tables, "ports", "switches")
    files = list_files(spark, site.capture_dir)
    for df in (
        validate_dump_files(list_files(spark, site.dump_dir), *topology_dfs),
        validate_captures(
            files.locations(), *topology_dfs, LoadOptions(applications=True)
        ),
        build_dump_chunks(files),
    ):
        assert not re.search(
            r"\) Exchange\nInput .*\b(content|frame|payload|line)#", plan_of(df)
        )
    assert not re.search(
        r"\) Exchange\nInput .*\bframe#",
        plan_of(captures.dissect_applications(spark, site.tables)),
    )


@pytest.mark.parametrize("table", ["scan", "switches", "ports", "links", "hosts"])
def test_topology_documents_are_parsed_once(spark, sample_dir, plan_of, table):
    assert (
        plan_of(getattr(topology, f"topology_{table}")(spark, sample_dir)).count(
            "regexp_replace("
        )
        == 1
    )


def test_scratch_table_resets_plan_size_estimate(spark, capsys):
    df = spark.range(10_000)
    scratch_table(df.join(df, "id").join(df, "id")).explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ KiB", capsys.readouterr().out)


def test_deduplicated_table_skips_duplicate_load_detection(spark, sample_dir, plan_of):
    packets_df = read_table(spark, sample_dir, "packets")
    assert [
        "bit_or" in plan_of(count_tcp_retransmissions(df))
        for df in (packets_df, mark_deduplicated(packets_df))
    ] == [True, False]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        traffic.top_talkers(spark, sample_dir)
    )


@pytest.mark.parametrize("query", [flows.flowlet_marks, tcp.tcp_round_trips])
def test_two_level_window_scans_packets_once(spark, sample_dir, plan_of, query):
    result_df = query(spark, sample_dir)
    result_df.collect()
    plan = plan_of(result_df)
    executed_scan_ids = set(
        re.findall(r"Scan parquet +\((\d+)\)", plan.partition("== Initial Plan ==")[0])
    )
    packet_scan_ids = set(
        re.findall(
            r"\((\d+)\) Scan parquet \n.*\n.*\nLocation: .*packets.parquet", plan
        )
    )
    assert len(executed_scan_ids & packet_scan_ids) == 1


@pytest.mark.parametrize(
    "query", [captures.decode_frames, captures.dissect_applications]
)
def test_decoding_avoids_unicode_case_mapping(spark, sample_dir, plan_of, query):
    assert not re.search(
        r"\b(lower|upper|initcap)\(", plan_of(query(spark, sample_dir))
    )


def test_frame_lowercasing_uses_binary_fast_path(spark, sample_dir, plan_of, capsys):
    frames_df = captures.pcap_scan(spark, sample_dir)
    assert "translate(" not in plan_of(frames_df)
    frames_df.collect()
    frames_df.explain("codegen")
    assert re.findall(r"Lower\.exec\w+", capsys.readouterr().out) == [
        "Lower.execBinary"
    ]
