import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from hopscope.operators.connections import decode_captures
from hopscope.operators.decoding import decode_frames
from hopscope.operators.dissection import dissect_applications, with_applications
from hopscope.operators.reassembly import extract_payload_segments, reassemble_streams
from hopscope.queries import captures
from hopscope.sources.captures import (
    FRAMES_PER_RUN,
    _open_captures,
    summarize_captures,
    read_frames,
    unpack_captures,
)
from hopscope.sources.folders import list_files
from hopscope.sources.tables import read_archived_captures
from tests.support import plain_captures, wire
from tests.support.awkward import make_tcp_conversation
from tests.support.tables import assert_same_rows, collect_rows, write_files
from tests.support.wire import ethernet, ipv4, ipv6, tcp, udp

# A complete capture written by hand, to catch bugs shared by the builders and the readers.
HANDWRITTEN_PCAP = bytes.fromhex(
    "d4c3b2a1 0200 0400 00000000 00000000 ffff0000 01000000"
    "01000000 02000000 4a000000 4a000000"
    "020000000002 020000000001 0800"
    "45 00 003c 0001 4000 40 06 0000 c0a80001 0a0000fe"
    "9c40 0050 fffffffe 00000000 a0 02 faf0 0000 0000"
    "020405b4 0402 080a8000000100000000 01 030307"
)


def make_capture_df(spark, content):
    row = "s1-eth1_in.pcap", len(content), content
    return spark.createDataFrame(
        [row], "file_name string, size_bytes long, content binary"
    )


def test_decodes_handwritten_capture(spark):
    expected = {
        "epoch_ns": 1_000_002_000,
        "total_length": 74,
        "protocol": "TCP",
        "src_ip": "192.168.0.1",
        "dst_ip": "10.0.0.254",
        "src_l4_port": 40000,
        "dst_l4_port": 80,
        "payload_length": 0,
        "tcp_flags": "[SYN]",
        "raw_seq": 2**32 - 2,
        "seq": 0,
        "ack": None,
        "window_size": 64240,
        "mss": 1460,
        "sack_perm": True,
        "tsval": 2**31 + 1,
        "tsecr": 0,
        "window_scale": 128,
    }
    assert collect_rows(
        decode_captures(make_capture_df(spark, HANDWRITTEN_PCAP)).select(*expected)
    ) == [expected]


def test_capture_summary_matches_reference(spark, data_dir):
    assert_same_rows(
        summarize_captures(read_archived_captures(spark, data_dir)),
        plain_captures.captures(data_dir),
    )


@pytest.mark.parametrize(
    "query, container", [(captures.pcap_scan, "pcap"), (captures.pcapng_scan, "pcapng")]
)
def test_scans_match_reference(spark, data_dir, query, container):
    assert_same_rows(query(spark, data_dir), plain_captures.frames(data_dir, container))


def test_decoded_frames_match_reference(spark, data_dir):
    assert_same_rows(
        captures.decode_frames(spark, data_dir), plain_captures.frames(data_dir)
    )


@pytest.mark.parametrize(
    "query", [captures.decode_tcp_headers, captures.relative_tcp_numbers]
)
def test_tcp_fields_match_reference(spark, data_dir, query):
    segments = [
        frame for frame in plain_captures.frames(data_dir) if frame["protocol"] == "TCP"
    ]
    assert_same_rows(query(spark, data_dir), segments)


def test_timestamps_match_reference(spark, data_dir):
    frames = plain_captures.frames(data_dir)
    min_epoch_ns = min((frame["epoch_ns"] for frame in frames), default=0)
    expected = [
        {**frame, "global_seconds": float(frame["epoch_ns"] - min_epoch_ns) / 1e9}
        for frame in frames
    ]
    assert_same_rows(captures.capture_clock(spark, data_dir), expected)


def test_oversized_capture_is_streamed_and_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hopscope.sources.captures.HELD_BYTES", 1_000)
    rng = random.Random(2)
    filler = [ethernet(ipv4(tcp(80, 80, seq=i))) for i in range(FRAMES_PER_RUN)]
    one_way = [
        ethernet(ipv4(tcp(seq=i, ack=9, flags=i and wire.ACK))) for i in range(3)
    ]
    frames = [
        frame
        for segment in one_way
        for frame in (
            *filler,
            *make_tcp_conversation(rng),
            *filler,
            segment,
            ethernet(wire.arp()),
        )
    ]
    files = {
        "large.pcap": wire.pcap(frames),
        "small.pcap": wire.pcap(filler[:50])[:-1],
        "empty.pcap": b"",
    }
    locations_df = list_files(spark, write_files(tmp_path, files)).locations()

    _, oversized_df = unpack_captures(locations_df)
    assert oversized_df.selectExpr("spark_partition_id()").distinct().count() > 1
    decoded_df = decode_captures(locations_df).dropna(subset="packet_number")
    expected = [
        {**frame, "state": capture["state"]}
        for capture in map(plain_captures.read_capture, files, files.values())
        for frame in capture["frames"]
    ]
    columns = (
        "capture_file",
        "state",
        "packet_number",
        "timestamp_seconds",
        "protocol",
        "seq",
        "ack",
        "window_size",
    )
    assert_same_rows(decoded_df.select(*columns), expected)


def test_dissection_identifies_and_describes_protocols(spark):
    # The requests and banners are synthetic.
    dns_query = (
        bytes.fromhex("c001 0100 0001 0000 0000 0000")
        + b"\x03www\x07example\x00\x00\x1c\x00\x01"
    )
    dns_response = dns_query[:2] + b"\x81\x80" + dns_query[4:]
    cases = [
        (
            ipv4(tcp(payload=b"GET /a HTTP/1.1\r\nHost: example\r\n")),
            "HTTP",
            "payload",
            "GET /a HTTP/1.1",
        ),
        (
            ipv4(tcp(payload=b"HTTP/1.1 200 OK\r\n")),
            "HTTP",
            "payload",
            "HTTP/1.1 200 OK",
        ),
        (ipv4(tcp(payload=b"POST /cut-sho")), "HTTP", "payload", "POST /cut-sho"),
        (
            ipv4(tcp(dport=80, payload=bytes.fromhex("1603010200 01"))),
            "TLS",
            "payload",
            "Client Hello",
        ),
        (
            ipv6(tcp(payload=bytes.fromhex("1703030001 ff"))),
            "TLS",
            "payload",
            "Application Data",
        ),
        (
            ipv4(tcp(payload=b"SSH-2.0-example\r\n")),
            "SSH",
            "payload",
            "SSH-2.0-example",
        ),
        (
            ipv4(tcp(sport=22, payload=b"\xff" * 44)),
            "SSH",
            "port",
            "Application data (len=44)",
        ),
        (
            ipv4(udp(dport=53, payload=dns_query)),
            "DNS",
            "payload",
            "Standard query 0xc001 AAAA www.example",
        ),
        (
            ipv4(udp(sport=53, payload=dns_response)),
            "DNS",
            "payload",
            "Standard query response 0xc001 AAAA www.example",
        ),
        (
            ipv4(tcp(dport=443)),
            "TCP",
            "header",
            "40000 → 443 [ACK] Seq=1 Ack=1 Win=100 Len=0",
        ),
        (ipv4(udp(payload=b"GET / HTTP/1.1")), "UDP", "header", "6000 → 6001 Len=14"),
        (
            ipv4((1, bytes([8, 0, 0, 0]))),
            "ICMP",
            "header",
            "Echo (ping) request type=8 code=0",
        ),
        (ipv4(udp(), fragment_bits=185), "IPv4", "header", "Fragmented IP protocol"),
        (wire.arp(1), "ARP", "header", "Who has 10.0.0.2? Tell 10.0.0.1"),
        (wire.arp(2), "ARP", "header", "10.0.0.1 is at 02:00:00:00:00:a1"),
    ]
    packets_df = decode_captures(
        make_capture_df(spark, wire.pcap([ethernet(case[0]) for case in cases])),
        with_applications,
    )
    dissected_df = (
        dissect_applications(packets_df)
        .orderBy("packet_number")
        .select("protocol", "evidence", "description")
    )
    assert [tuple(row) for row in dissected_df.collect()] == [
        case[1:] for case in cases
    ]


def test_dissection_describes_every_decoded_frame(spark, data_dir):
    result_df = captures.dissect_applications(spark, data_dir).selectExpr(
        "capture_file",
        "packet_number",
        "coalesce(transport, protocol) AS protocol",
        "isnotnull(description) AS told",
    )
    assert_same_rows(
        result_df,
        [
            {**frame, "told": bool(frame["protocol"])}
            for frame in plain_captures.frames(data_dir)
        ],
    )


def make_single_partition_captures(spark):
    """Create a single-partition DataFrame of 60 captures, each 200 kB with five frames."""
    content = wire.pcap([ethernet(ipv4(udp(payload=bytes(40_000))))] * 5)
    file_names_df = spark.range(60, numPartitions=1).selectExpr(
        "concat(id, '.pcap') AS file_name"
    )
    return file_names_df.withColumns(
        {"size_bytes": lit(len(content)), "content": lit(content)}
    )


def test_capture_table_is_scanned_in_small_batches(plain_session, small_batches_only):
    assert (
        read_frames(
            make_single_partition_captures(plain_session), "pcap", spread=False
        ).count()
        == 300
    )


def test_applications_are_dissected_in_small_batches(plain_session, small_batches_only):
    packets_df = decode_captures(
        make_single_partition_captures(plain_session), with_applications
    )
    assert len(dissect_applications(packets_df).collect()) == 300


def test_frames_are_decoded_in_small_batches(plain_session, small_batches_only):
    decoded_df = decode_frames(
        read_frames(make_single_partition_captures(plain_session))
    )
    assert decoded_df.groupBy("protocol", "payload_length").count().collect() == [
        ("UDP", 40_000, 300)
    ]


def test_large_capture_in_table_is_not_copied():
    content = wire.pcap([ethernet(ipv4(tcp(payload=bytes(40_000))))] * 200)
    batch = pa.record_batch({"size_bytes": [len(content)], "content": [content]})
    tracemalloc.start()
    try:
        assert sum(1 for _, capture in _open_captures([batch]) for _ in capture) == 200
        assert tracemalloc.get_traced_memory()[1] < len(content) / 4
    finally:
        tracemalloc.stop()


def test_connections_are_sorted_in_bounded_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hopscope.plans.crowding.ROWS_PER_TASK", 200)
    frames = [
        ethernet(ipv4(tcp(sport=1_024 + i // 4, seq=70 + i % 4))) for i in range(1_000)
    ]
    capture_dir = write_files(
        tmp_path, {f"{i}.pcap": wire.pcap(frames) for i in range(4)}
    )
    rows = (
        decode_captures(list_files(spark, capture_dir).locations())
        .select(spark_partition_id(), "seq")
        .collect()
    )
    assert Counter(seq for _, seq in rows) == dict.fromkeys([1, 2, 3, 4], 1_000)
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 300


def test_large_captures_in_table_are_dissected_in_small_batches(
    plain_session, small_batches_only
):
    # The banners and the corruption are synthetic.
    banners = [f"SSH-2.0-example{i}" for i in range(150)]
    valid_pcap = wire.pcap(
        [
            ethernet(ipv4(tcp(payload=f"{banner}\r\n".encode() + bytes(40_000))))
            for banner in banners
        ]
    )
    files = {
        "whole.pcap": valid_pcap,
        "cut.pcap": valid_pcap[: 2 * 2**20],
        "empty.pcap": b"",
        "short.pcap": valid_pcap[:90_000],
    }
    rows = [
        (name, len(content), content)
        for name, content in [("whole.pcap", valid_pcap), *files.items()]
    ]
    captures_df = plain_session.createDataFrame(
        rows, "file_name string, size_bytes long, content binary"
    ).coalesce(1)
    dissected_df = dissect_applications(
        decode_captures(captures_df, with_applications).dropna(subset="packet_number")
    )
    frame_counts = [
        ("whole.pcap", 150),
        ("whole.pcap", 150),
        ("cut.pcap", 52),
        ("short.pcap", 2),
    ]
    expected = [
        (name, i + 1, banners[i]) for name, count in frame_counts for i in range(count)
    ]
    assert sorted(
        dissected_df.select("capture_file", "packet_number", "description").collect()
    ) == sorted(expected)


def test_decoding_many_small_frames_uses_bounded_memory(spark, monkeypatch):
    dataframe_class = type(spark.range(0))
    map_in_arrow = dataframe_class.mapInArrow

    def check_peak_memory(batches):
        # Arrow imports pandas when it builds its first array; keep that out of the measurement.
        pa.array([0])
        tracemalloc.start()
        try:
            yield from batches
            if (peak := tracemalloc.get_traced_memory()[1]) > 12 * 2**20:
                raise MemoryError(f"{peak} bytes were held")
        finally:
            tracemalloc.stop()

    def traced_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: check_peak_memory(func(batches)), schema
        )

    monkeypatch.setattr(dataframe_class, "mapInArrow", traced_map_in_arrow)
    # The last frame is deliberately truncated.
    capture_df = make_capture_df(
        spark, wire.pcap([ethernet(ipv4(udp()))] * 80_000)[:-1]
    ).coalesce(1)
    grouped = decode_frames(read_frames(capture_df, spread=False)).groupBy(
        "state", "protocol"
    )
    totals_df = grouped.agg(F.count("*"), F.sum("packet_number"))
    assert totals_df.collect() == [("damaged", "UDP", 79_999, sum(range(80_000)))]


def test_long_stream_is_reassembled_in_small_batches(plain_session, small_batches_only):
    plain_session.conf.set("spark.sql.shuffle.partitions", "1")
    payload = random.Random(3).randbytes(6_000_000)
    frames = [
        ethernet(ipv4(tcp(seq=offset, payload=payload[offset : offset + 40_000])))
        for offset in range(0, len(payload), 40_000)
    ]
    segments_df = extract_payload_segments(
        read_frames(make_capture_df(plain_session, wire.pcap(frames)))
    )
    chunks = sorted(
        reassemble_streams(segments_df).select("position", "content").collect()
    )
    assert b"".join(content for _, content in chunks) == payload
