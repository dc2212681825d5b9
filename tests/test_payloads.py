"""All requests, responses and hostnames in these tests are synthetic."""

import random
import struct

import pytest

from hopscope.operators import legs, reassembly, tls, web
from hopscope.plans.lineage import scratch_table
from hopscope.queries import payloads
from hopscope.sources.captures import read_frames
from hopscope.sources.tables import read_archived_captures
from tests.support import plain_payloads, wire
from tests.support.awkward import NOON
from tests.support.tables import write_tables

CLIENT, SERVER = "10.0.0.1", "10.0.0.2"


def write_payload_captures(data_dir, files):
    return write_tables(
        data_dir,
        payload_captures=[
            (name, NOON, wire.pcap(frames)) for name, frames in files.items()
        ],
    )


def make_tcp_segment(seq, payload=b"", port=40000, back=False, flags=wire.ACK):
    ports, hosts = (
        ((81, port), (SERVER, CLIENT)) if back else ((port, 81), (CLIENT, SERVER))
    )
    return (
        wire.ethernet(
            wire.ipv4(
                wire.tcp(*ports, seq=seq % 2**32, flags=flags, payload=payload), *hosts
            )
        )
        + b"pad"
    )


def reassemble_stream_chunks(spark, data_dir, block_bytes):
    segments_df = reassembly.extract_payload_segments(
        read_frames(read_archived_captures(spark, data_dir, "payload_captures"))
    )
    return segments_df, scratch_table(
        reassembly.reassemble_streams(segments_df, block_bytes)
    )


@pytest.mark.parametrize(
    "query, plain",
    [
        (payloads.reassemble_tcp_streams, plain_payloads.summaries),
        (payloads.http_transactions, plain_payloads.http_transactions),
        (payloads.tls_handshakes, plain_payloads.tls_handshakes),
    ],
)
def test_results_match_reference_implementation(spark, sample_dir, query, plain):
    assert sorted(query(spark, sample_dir).collect()) == sorted(plain(sample_dir)) != []


def test_reassembly_handles_overlaps_and_sequence_wraparound_across_runs_and_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reassembly, "FRAMES_PER_RUN", 4)
    rng = random.Random(8)
    overlapping = [
        make_tcp_segment(rng.randint(-90, 200), rng.randbytes(rng.randrange(12)))
        for _ in range(70)
    ]
    wraparound = [make_tcp_segment(step * 2**31, b"ab", port=1) for step in range(7)]
    before_start = [
        make_tcp_segment(50, port=2),
        make_tcp_segment(40, b"early", port=2),
    ]
    with_gap = [make_tcp_segment(seq, rng.randbytes(100)) for seq in (0, 101)]
    files = {
        "a.pcap": [
            make_tcp_segment(-60, b"syn", flags=wire.SYN),
            *overlapping,
            *wraparound,
            *before_start,
        ],
        "b.pcap": with_gap,
    }
    data_dir = write_payload_captures(
        tmp_path, files | {"c.pcap": [make_tcp_segment(-1), *with_gap]}
    )
    summary_df = reassembly.summarize_streams(
        *reassemble_stream_chunks(spark, data_dir, 16), stretch_bytes=40
    )
    assert sorted(summary_df.collect()) == sorted(plain_payloads.summaries(data_dir))


def test_http_requests_are_matched_to_responses(spark, tmp_path):
    requests = [
        b"HEAD /a HTTP/1.1\r\nHOST:  Ex\xc9.test \r\nHost: second\r\n\r\n",
        b"POST /b HTTP/1.1\r\ntransfer-encoding: gzip, Chunked\r\n\r\n"
        b"3;x\r\nabc\r\nA\r\n0123456789\r\n0\r\nT: 1\r\n\r\n",
        b"PUT /c HTTP/1.0\r\nContent-Length: 18\r\n\r\nGET / HTTP/1.1\r\n\r\n",
        b"PUT /d HTTP/1.1\r\nContent-Length: 9\r\n\r\ncut",
    ]
    responses = [
        b"HTTP/1.1 200 OK\r\nContent-Length: 50\r\n\r\nHTTP/1.1 100 Continue\r\n\r\n",
        b"HTTP/1.1 304 Not Modified\r\nContent-Length: 5\r\n\r\nHTTP/1.0 500 \r\n\r\nto the end",
    ]

    def make_segments(messages, **kwargs):
        return [
            make_tcp_segment(len(b"".join(messages[:index])), message, **kwargs)
            for index, message in enumerate(messages)
        ]

    get_request = b"GET /e HTTP/1.1\r\n\r\n"
    files = {
        "c.pcap": [
            *make_segments(requests),
            *make_segments(responses, back=True),
            *make_segments(
                [get_request, b"GET /bad HTTP/1.1\r\nno colon\r\n\r\n", get_request],
                port=1,
            ),
            *(make_tcp_segment(seq, get_request, port=2) for seq in (0, 100)),
        ],
        "a.pcap": [
            make_tcp_segment(0, b"HTTP/1.1 204 No\r\n\r\n", port, back=True)
            for port in (40000, 1)
        ],
        "b.pcap": [make_tcp_segment(0, b"HTTP/1.1 404 No\r\n\r\n", 1, back=True)],
    }
    result_df = web.http_transactions(
        reassemble_stream_chunks(spark, write_payload_captures(tmp_path, files), 7)[1]
    )
    assert sorted(
        result_df.drop("capture_file", "src_ip", "dst_ip", "dst_l4_port").collect()
    ) == [
        (1, 1, "GET", "/e", None, 0, 204, 0, -5_000),
        (2, 1, "GET", "/e", None, 0, None, None, None),
        (40000, 1, "HEAD", "/a", "exÉ.test", 0, 200, 0, 4_000),
        (40000, 2, "POST", "/b", None, 13, 304, 0, 4_000),
        (40000, 3, "PUT", "/c", None, 18, 500, 10, 3_000),
        (40000, 4, "PUT", "/d", None, 3, None, None, None),
    ]


def test_unusual_http_framing_does_not_drop_later_requests(spark, tmp_path):
    framings = [
        b"Content-Length: " + b"0" * 5_000 + b"3\r\n\r\nabc",
        b"Content-Length: 3, 03,\r\ncontent-length: 3\r\n\r\nabc",
        b"Transfer-Encoding: , chunked,\r\nContent-Length: 1\r\n\r\n3\r\nabc\r\n0\r\n\r\n",
        b"Content-Length: " + b"9" * 5_000 + b"\r\n\r\nabc",
    ]
    frames = [
        make_tcp_segment(
            0, b"".join(b"PUT / HTTP/1.1\r\n" + framing for framing in framings)
        )
    ]
    result_df = web.http_transactions(
        reassemble_stream_chunks(
            spark, write_payload_captures(tmp_path, {"a.pcap": frames}), 999
        )[1]
    )
    assert sorted(result_df.select("request_number", "request_bytes").collect()) == [
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 3),
    ]


def make_long_conversation(port, exchanges):
    for back, stream in enumerate(map(b"".join, zip(*exchanges))):
        yield from (
            make_tcp_segment(start, stream[start : start + 300], port, back)
            for start in range(0, len(stream), 300)
        )


def test_long_connections_with_mixed_content_are_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    def make_http_message(start_line, body):
        return b"%s\r\nContent-Length: %d\r\n\r\n%s" % (start_line, len(body), body)

    get_request = b"GET / HTTP/1.1\r\n\r\n"
    ok_response = make_http_message(b"HTTP/1.1 200 OK", b"x" * 150)
    chunked = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
        + b"9\r\n123456789\r\n" * 150
        + b"0\r\n\r\n"
    )
    head = b"HEAD / HTTP/1.1\r\n\r\n", ok_response[:-150]
    upload = (
        make_http_message(b"PUT /a HTTP/1.1", b"y" * 400),
        b"HTTP/1.1 100 \r\n\r\n" + ok_response,
    )
    baseline = [(get_request, ok_response), (b"\r\n" + get_request, chunked), upload]
    embedded_messages = make_http_message(
        b"POST / HTTP/1.1", b"-" * 900 + get_request
    ), make_http_message(b"HTTP/1.1 200 OK", b"-" * 900 + ok_response)
    tunnel = b"CONNECT a:1 HTTP/1.1\r\n\r\n", b"HTTP/1.1 200 OK\r\n\r\n"
    responses_as_body = make_http_message(b"HTTP/1.1 200 OK", ok_response * 3)
    ambiguous_head = head[0] + get_request * 3, responses_as_body
    edge_cases = [
        (get_request, responses_as_body),
        embedded_messages,
        (b"broken\r\n", ok_response),
        ambiguous_head,
        tunnel,
        head,
    ]
    frames = [
        list(
            make_long_conversation(
                port, [head, *baseline * 4, edge_case, *baseline * 4]
            )
        )
        for port, edge_case in enumerate(edge_cases)
    ]
    lossy_frames = list(make_long_conversation(9, baseline * 8))
    data_dir = write_payload_captures(
        tmp_path,
        {
            "a.pcap": [
                *sum(frames, []),
                *lossy_frames[:9],
                *lossy_frames[10:40],
                *lossy_frames[41:],
            ]
        },
    )

    unsplit_dfs = []
    original_walk_whole = legs.walk_whole
    for module in (legs, web):
        monkeypatch.setattr(
            module,
            "walk_whole",
            lambda rows, walk: unsplit_dfs.append(rows)
            or original_walk_whole(rows, walk),
        )
    result_df = web.http_transactions(
        reassemble_stream_chunks(spark, data_dir, 256)[1], leg_bytes=768
    )
    assert sorted(result_df.collect()) == sorted(
        plain_payloads.http_transactions(data_dir)
    )
    assert [{row.src_l4_port for row in df.collect()} for df in unsplit_dfs] == [
        set(),
        set(),
        {3, 4},
    ]


def vector(size, *contents):
    return len(b"".join(contents)).to_bytes(size) + b"".join(contents)


def hello(kind, *extensions):
    cipher_and_compression = (
        vector(2, b"\x13\1") + vector(1, b"\0")
        if kind == tls.CLIENT_HELLO
        else b"\xc0\x2f\0"
    )
    extension_bytes = vector(
        2,
        *(
            extension_type.to_bytes(2) + vector(2, content)
            for extension_type, content in extensions
        ),
    )
    return bytes([kind]) + vector(
        3,
        b"\3\3",
        bytes(32),
        vector(1, b"id"),
        cipher_and_compression,
        extension_bytes if extensions else b"",
    )


def make_tls_records(message, size=999, kind=tls.HANDSHAKE):
    return b"".join(
        bytes([kind, 3, 1]) + vector(2, message[offset : offset + size])
        for offset in range(0, len(message), size)
    )


@pytest.mark.parametrize("block_bytes", [9, 9_999])
def test_tls_client_hellos_are_matched_to_server_responses(
    spark, tmp_path, block_bytes
):
    sni = (0, vector(2, b"\1" + vector(2, b"other"), b"\0" + vector(2, b"Ex\xc9.Test")))
    alpn = (16, vector(2, vector(1, b"h2"), vector(1, b"A/1")))
    duplicate_sni = (0, vector(2, b"\0\0\1x"))
    full_hello = hello(1, sni, alpn, duplicate_sni)
    minimal_hello = make_tls_records(hello(1))
    alert = make_tls_records(b"\2\x46", kind=tls.ALERT)
    exchanges = {
        1: (
            make_tls_records(full_hello + b"next", size=3),
            make_tls_records(hello(2, (43, b"\3\4"), (43, b"\3\2"))),
        ),
        2: (minimal_hello, make_tls_records(hello(2), size=20) + alert),
        3: (minimal_hello, alert),
        4: (minimal_hello, make_tls_records(hello(2) + b"next")[:-1]),
        5: (minimal_hello, make_tls_records(hello(2)[:9]) + alert),
        6: (minimal_hello, b"HTTP/1.1 400 Bad Request"),
        7: (minimal_hello, b""),
        8: (minimal_hello[:-1], alert),
        9: (make_tls_records(hello(1, (0, vector(2, b"\0\0\x09short")))), alert),
        10: (
            make_tls_records(full_hello[:30])
            + alert
            + make_tls_records(full_hello[30:]),
            alert,
        ),
    }
    frames = [
        make_tcp_segment(0, payload, port, back)
        for port, exchange in exchanges.items()
        for back, payload in enumerate(exchange)
    ]
    other_capture_frames = [
        make_tcp_segment(0, alert, port, back=True) for port in (6, 7)
    ]
    data_dir = write_payload_captures(
        tmp_path, {"b.pcap": frames, "a.pcap": other_capture_frames}
    )
    result = sorted(
        tls.tls_handshakes(
            reassemble_stream_chunks(spark, data_dir, block_bytes)[1]
        ).collect()
    )
    assert result == sorted(plain_payloads.tls_handshakes(data_dir))
    assert {row.src_l4_port: row[5:] for row in result} == {
        1: ("exÉ.test", "h2,A/1", "accepted", 0x0304, 0xC02F, None),
        2: (None, None, "accepted", 0x0303, 0xC02F, None),
        **dict.fromkeys((3, 7), (None, None, "refused", None, None, 70)),
        **dict.fromkeys((4, 5, 6), (None, None, "unanswered", None, None, None)),
    }


def test_dns_lookups_are_matched_to_earliest_response(spark, tmp_path):
    def make_dns_frame(transaction_id, name, rcode=None, answers=()):
        header = struct.pack(
            ">6H",
            transaction_id,
            0 if rcode is None else 0x8180 | rcode,
            1,
            len(answers),
            0,
            0,
        )
        ports, hosts = (
            ((4000, 53), (CLIENT, SERVER))
            if rcode is None
            else ((53, 4000), (SERVER, CLIENT))
        )
        return wire.ethernet(
            wire.ipv4(
                wire.udp(*ports, header + name + b"\0\1\1\0\1" + b"".join(answers)),
                *hosts,
            )
        )

    def make_dns_record(kind, rdata, owner=b"\xc0\x0c"):
        return owner + struct.pack(">HHIH", kind, 1, 60, len(rdata)) + rdata

    name = b"\3www\4test"
    a_record = make_dns_record(1, b"\x09\0\0\1")
    aaaa_record = make_dns_record(28, bytes(15) + b"\1", b"\1a\xc0\x10")
    pointer_loop_record = make_dns_record(
        1, bytes(4), struct.pack(">H", 0xC000 + 17 + len(a_record))
    )
    frames = [
        make_dns_frame(1, name.upper()),
        make_dns_frame(1, name),
        make_dns_frame(
            1,
            name,
            0,
            [
                make_dns_record(5, b"\xc0\x10"),
                aaaa_record,
                a_record,
                a_record,
                make_dns_record(1, b"\1\2\3\4")[:-1],
            ],
        ),
        make_dns_frame(1, name, 2),
        make_dns_frame(2, b"", 3, [a_record, pointer_loop_record, aaaa_record]),
        make_dns_frame(2, b""),
        make_dns_frame(3, name),
        make_dns_frame(4, name, 0),
        make_dns_frame(5, name)[:-3],
    ]
    result_df = payloads.dns_lookups(
        spark, write_payload_captures(tmp_path, {"a.pcap": frames})
    ).drop("first_ns")
    assert sorted(result_df.collect()) == [
        (CLIENT, 4000, SERVER, 1, "www.test", 257, 2, 0, 2_000, "9.0.0.1,::1"),
        (CLIENT, 4000, SERVER, 2, "", 257, 1, 3, -1_000, "9.0.0.1"),
        (CLIENT, 4000, SERVER, 3, "www.test", 257, 1, None, None, None),
    ]


@pytest.mark.parametrize(
    "query",
    ["reassemble_tcp_streams", "http_transactions", "tls_handshakes", "dns_lookups"],
)
def test_returns_empty_result_without_captures(spark, empty_dir, query):
    assert getattr(payloads, query)(spark, empty_dir).isEmpty()
