"""Tables of edge cases that their schemas allow. All data, including the corrupt inputs, is synthetic."""

import json
import random
from datetime import datetime, timedelta
from ipaddress import IPv6Address

from tests.support import wire
from tests.support.tables import packet
from tests.support.wire import (
    ACK,
    SYN,
    ethernet,
    ipv6_extension,
    interface,
    ipv4,
    ipv6,
    packet_block,
    section,
    tcp,
    udp,
)

NOON = datetime(2024, 1, 1, 12)
ADDRESSES = (
    ["10.0.0.1"] * 4
    + ["10.0.0.2"] * 3
    + ["10.0.0.10", "fe80::1", "Broadcast", "～", "😀", ""]
)
FLAGS = ["[SYN]", "[SYN,", "[RST,", "[RST]", "[ACK]", "[PSH,", "[TCP", ""]
VALID_LINE = "7 0.25 10.0.0.1 → 10.0.0.2 TCP 74 40000 → 5001 [SYN, ACK] Seq=0 Ack=1 Win=83 Len=5 MSS=1460 SACK_PERM WS=2"
EDGE_CASE_TOKENS = (
    "→ -> 12 007 99999999999 -3 +4 1.5 1e3 .5 5. 1e999 nan 1_0 ٣ x [ACK] [TCP [FIN, PSH, ACK] ACK]x [] SACK_PERM=1 "
    "Seq= Seq=+7 Seq=-9223372036854775808 Seq=9223372036854775807 Ack=9223372036854775808 Len=2147483647 Len=18, "
    "Len=-2147483648 Len=2147483648 Len=00000000000000000003 len=x maxLen=? TSval=1 TSecr=2 WS=1.0 MSS=١"
).split()
WHITESPACE_VARIANTS = [" ", " ", " ", "   ", "\t", "\r", "\xa0", " ", "\x85", " ", "　"]

SWITCHES = [(1, "s1"), (2, "s2"), (4, "s10"), (5, "s3"), (6, "s4"), (9, "idle")]
# Dangling foreign keys: port 13 references a missing switch, and port 99 (used in LINKS) does not exist.
PORTS = [
    (1, 1, 1),
    (2, 1, 2),
    (3, 1, 3),
    (4, 1, 4),
    (5, 2, 1),
    (6, 2, 2),
    (7, 2, 3),
    (8, 2, 4),
    (9, 4, 1),
]
PORTS += [
    (10, 4, 2),
    (11, 4, 3),
    (12, 5, 1),
    (13, 10, 1),
    (14, 5, 2),
    (15, 6, 1),
    (16, 1, 5),
    (17, 5, 3),
]
LINKS = [
    (1, 1, 1, "host-switch", 1),
    (2, 2, 5, "switch-switch", 1),
    (3, 5, 2, "switch-switch", 7),
    (4, 3, 6, "switch-switch", None),
    (5, 7, 9, "switch-switch", 4),
    (6, 8, 8, "switch-host", 0),
    (7, 10, 12, "switch-switch", 0),
    (8, 14, 16, "switch-switch", None),
    (9, 11, 15, "switch-switch", 2_000_000_000),
    (10, 17, 99, "switch-switch", -1),
    (11, 13, 4, "router", 1),
    (12, 1, 1, "host-switch", 2),
    (13, 9, 10, "switch-switch", 3),
]

# Two hosts joined by two paths of unequal capacity.
DIAMOND_TOPOLOGY = {
    "switches": {"s1": {}, "s2": {}, "s3": {}, "s4": {}},
    "links": [
        ["h1", "s1"],
        ["s1", "s2", {"bw": 4}],
        ["s2", "s4", {"bw": 4}],
        ["s1", "s3", {"bw": 4}],
        ["s3", "s4", {"bw": 2}],
        ["s4", "h2"],
    ],
}
EDGE_CASE_LINKS = [
    '["s1", "s1"], ["s1", "r1"], ["h7", "h07"], ["h256", "s1", {"bw": 2.5}, 7], ["S1", "H1"], ["s1", "h26", {}]',
    '["s1", "h1", {"bw": -0.5}], ["s1", "h1", {"bw": null}], ["s1", "", {"bw": 1e3, "bw": 2147483647}]',
    r'["s1", "h1", {"note": "a \"bw\": 3, \\", "x": {"bw": "y"}}], ["{", "[1]"]',
    *(
        '["s1"]',
        "[]",
        "null",
        '"[\\"s1\\", \\"h1\\"]"',
        '["s1", 5]',
        '["s1", null]',
        '["s1", ["h1"]]',
        "{}",
    ),
    *(
        f'["s1", "h1", {options}]'
        for options in ("null", "4", '"{}"', "[]", '{"bw": "4"}', '{"bw": true}')
    ),
    *(
        f'["s1", "h1", {{"bw": {bw}}}]'
        for bw in ("2147483648", "[1]", "1e999", "NaN", "01")
    ),
    *(
        '["s1", "s9"]',
        '["s9", "hx"]',
        '["s1", "host1"]',
        '["s1", "h"]',
        '["s1", "h1234567890"]',
        '["s1", "h1\\n"]',
    ),
]
EDGE_CASE_DOCUMENTS = [
    *(
        "",
        " ",
        "null",
        "5",
        '"x"',
        "[]",
        '[{"topology": {}}]',
        "{}",
        '{"topology": []}',
        '{"topology": "{}"}',
    ),
    *(
        '{"topology": {}}\n',
        '{"topology": {}} x',
        '{"topology": {}}}',
        '{"topology": {}}]',
        '{"topology": {}}, "a": 1',
    ),
    *(
        "{'topology': {}}",
        '{"topology": {},}',
        '{"topology": {"links": [["s1"',
        '{"a": "\t", "topology": {}}',
    ),
    *(
        f'{{"topology": {{"{key}": {value}}}}}'
        for key in ("switches", "links")
        for value in ("null", "[]", "{}", '""')
    ),
    '{"topology": 1, "topology": {"switches": {"s9": 1, "core": null, "s2": {}, "s9": 2}, "links": [["s2", "s9"]]}}',
    '{"Topology": {}, "fault": "x", "complete": false}',
]


def _make_random_packet(rng):
    direction = rng.choice(["in"] * 10 + ["out"] * 10 + ["IN", ""])
    row = packet(
        port=rng.choice([1, 1, 2, 2, 3, 4, 5, 5, 6, 7, 8, 9, 13, 99, None]),
        direction=direction,
        timestamp_seconds=rng.choice(
            [-1.0, 0.0, 0.1, 0.15, 0.2, 1.0, 2.0, 7.95, 60.0, 61.0]
        )
        + rng.choice([0, 0, 5e-7, -5e-7, 1e-6, 0.001, 0.009999, 0.01, 0.05, 0.050001]),
        src_ip=rng.choice(ADDRESSES),
        dst_ip=rng.choice(ADDRESSES),
        src_l4_port=rng.choice([80, 80, 80, 443, None]),
        dst_l4_port=rng.choice([80, 80, 80, 443, None]),
        protocol=rng.choice(
            ["TCP"] * 12 + ["UDP", "tcp", "ICMP", "ıcmp", "ICMPv6", " TCP"]
        ),
        total_length=rng.choice([60, 60, 1514, 9000, 0, -5, None]),
        payload_length=rng.choice([100, 100, 100, 0, -7, None]),
        tcp_flags=rng.choice(FLAGS),
        seq=rng.choice([0, 1, 101, 2**31, 2**31 + 1, 2**32 - 1, -4, 2**63 - 1, None]),
        ack=rng.choice([1, None]),
        mss=rng.choice([1400, 1460, None]),
        sack_perm=rng.random() < 0.7,
        tsval=rng.choice([1, 1, 2, None]),
        tsecr=rng.choice([1, 1, 2, None]),
        capture_file=rng.choice(["a", "A", "a ", "s1-eth1_in.pcap.txt"]),
        packet_number=rng.choice(
            [rng.randint(-70, 1500), rng.randint(2**20 - 90, 2**20 + 90), 2**40]
        ),
    )
    return {"src_port_id": 2, "dst_port_id": 5, **row} if rng.random() < 0.1 else row


def _make_long_flow(rng):
    """Generate a flow of about twenty minutes, with inter-packet gaps at and near the timeout boundaries."""
    timestamp_us, rows = -30_000_000, []
    for packet_number in range(1, 220):
        timestamp_us += (
            15_000_001
            if packet_number == 170
            else rng.choice([0, 1, 50_000, 5_000_000, 14_999_999, 15_000_000])
        )
        capture_fields = {
            "timestamp_seconds": timestamp_us / 1e6,
            "capture_file": "long",
            "packet_number": packet_number,
        }
        rows.append(packet(1, "in", src_l4_port=22, payload_length=3, **capture_fields))
    return rows


def _packets(rng):
    port_scan = [
        packet(1, "in", src_ip="scanner", dst_l4_port=port, tcp_flags="[SYN]")
        for port in range(25)
    ]
    flood = [
        packet(8, "in", src_ip=f"bot{index}", timestamp_seconds=500.0)
        for index in range(12)
    ]
    rows = (
        [_make_random_packet(rng) for _ in range(9000)]
        + _make_long_flow(rng)
        + port_scan
        + flood
    )
    return [
        {**row, "id": packet_id}
        for row, packet_id in zip(rows, rng.sample(range(-50, 20_000), len(rows)))
    ]


def _make_frames(rng):
    complete_frames = [
        ethernet(
            ipv4(tcp(flags=SYN, options=wire.SYN_OPTIONS), options=bytes(8)),
            tags=[0x88A8, 0x8100],
        ),
        ethernet(
            ipv6(
                ipv6_extension(
                    0,
                    ipv6_extension(
                        43,
                        wire.ipv6_fragment(ipv6_extension(60, udp(payload=b"abc")), 0),
                        2,
                    ),
                )
            )
        ),
        ethernet(ipv4((1, bytes(8)))),
        ethernet(ipv6((58, bytes([135]) + bytes(7)))),
        ethernet(wire.arp()),
    ]
    hextet_lists = (
        [rng.choice(["0", "0", "1", "a0", "ffff"]) for _ in range(8)]
        for _ in range(150)
    )
    addresses = [
        "::",
        "::1",
        "1::",
        "::ffff:1.2.3.4",
        *(str(IPv6Address(":".join(hextets))) for hextets in hextet_lists),
    ]
    hex_options = "00 01 01 0204ffff 02040218 0402 030307 0303ff 080affffffff00000001 0503aa 1e02 0203aa 0401 fe20".split()
    option_samples = (
        bytes.fromhex("".join(rng.choices(hex_options, k=rng.randint(1, 6))))[:40]
        for _ in range(200)
    )
    return [
        *(
            frame[:length]
            for frame in complete_frames
            for length in range(len(frame) + 1)
        ),
        *(ethernet(ipv6(udp(), src=address)) for address in addresses),
        *(
            ethernet(
                ipv4(
                    tcp(flags=rng.randrange(256), options=options, payload=b"\x04\x02")
                )
            )
            for options in option_samples
        ),
        ethernet(ipv4(udp(), fragment_bits=0x2000)) + bytes(18),
        ethernet(ipv4(udp(), fragment_bits=185)),
        ethernet(ipv6(wire.ipv6_fragment(tcp(), 9))),
        ethernet(ipv4((17, bytes(8)))),
        ethernet(ipv4((4, ipv4(tcp())[1]))),
        ethernet((0x88CC, bytes(40)), tags=[0x8100] * 9),
    ]


def make_tcp_conversation(rng):
    """Yield bidirectional TCP frames with repeated SYNs, sequence number wraparound and self-addressed segments."""
    endpoints = [("10.0.0.1", 80), ("10.0.0.2", 80), ("10.0.0.2", 7)]
    for _ in range(120):
        (src, sport), (dst, dport) = rng.choice(endpoints[:2]), rng.choice(endpoints)
        seq_and_ack = [rng.choice([0, 5, 2**32 - 3]) for _ in range(2)]
        options = rng.choice([b"", bytes([3, 3, rng.randrange(16)])])
        segment = tcp(
            sport,
            dport,
            *seq_and_ack,
            rng.choice([SYN, SYN | ACK, ACK, ACK, ACK, 0]),
            65535,
            options,
        )
        yield ethernet(ipv4(segment, src, dst))


def _make_captures(rng):
    frame = ethernet(ipv4(udp(payload=b"x")))
    classic_pcap = wire.pcap(
        [frame] * 3, ">", nanoseconds=True, times=[500, 20, 999_999_999]
    )
    base_pcapng = section() + interface() + packet_block(frame, 5)
    multi_section_pcapng = (
        base_pcapng
        + wire.block(0xBAD, b"custom")
        + section(">")
        + interface(">", link_layer=101, resolution=12)
        + interface(">", resolution=0x8A, offset=-3)
        + packet_block(frame, 2**40 + 1, 1, ">")
        + packet_block(frame, 1999, 0, ">")
    )
    corrupt_captures = [
        *(
            classic_pcap[:length]
            for length in (2, 4, 23, 24, 30, 45, len(classic_pcap) - 1)
        ),
        *(
            multi_section_pcapng[:length]
            for length in (4, 27, 28, 50, len(multi_section_pcapng) - 4)
        ),
        base_pcapng + packet_block(frame, on=1),
        base_pcapng + section() + packet_block(frame),
        base_pcapng + packet_block(frame)[:-1] + b"\x01",
        base_pcapng + wire.block(6, bytes(8)),
        base_pcapng + wire.block(6, bytes(12) + b"\xff" * 8),
        base_pcapng + section().replace(b"\x4d", b"\x4e"),
        base_pcapng + bytes(12),
    ]
    return {
        "s1-eth1_in.pcap": wire.pcap(_make_frames(rng)),
        "s1-eth1_out.pcap": wire.pcap(_make_frames(rng)),
        "s1-eth2_out (2) ü%20+.pcapng": wire.pcap(list(make_tcp_conversation(rng))),
        "s1-eth2_out_12:00:00.pcap": classic_pcap,
        "s2-1_out_initial[1].pcap": multi_section_pcapng,
        "s2-eth2_out.pcap": wire.pcap([frame], link_layer=101),
        "s2-eth3_out.pcap": b"",
        "s2-eth4_out.pcap": b"not a capture",
        "s2-eth77_in.pcap": classic_pcap,
        "_s2-eth1_in.pcap": classic_pcap,
        "notes.pcap": classic_pcap[:-1],
        "s1-eth1_in.PCAP": classic_pcap,
        **{
            f"s1-eth3_in_{index}.pcapng": content
            for index, content in enumerate(corrupt_captures)
        },
    }


def _make_edge_case_line(rng):
    tokens = VALID_LINE.split()[: rng.choice([9, 10, 18, 18, 18])]
    for _ in range(rng.randint(0, 3)):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = [rng.choice(EDGE_CASE_TOKENS)]
    return (
        rng.choice(["", "  "])
        + "".join(token + rng.choice(WHITESPACE_VARIANTS) for token in tokens)[
            : rng.choice([None, -1])
        ]
    )


def _make_dumps(rng):
    return {
        "s1-eth1_in.pcap.txt": [_make_edge_case_line(rng) for _ in range(1200)],
        "s1-ethe02th_out.txt": [VALID_LINE],
        "s1-eth02eth_out ü.pcap.txt": [
            VALID_LINE,
            None,
            "",
            VALID_LINE,
            VALID_LINE.replace("→", "->"),
            None,
        ],
        "s2-eth1_in.txt": [VALID_LINE + " Len=1" * 3000],
        "s2-eth2_in.txt": [None],
        "s1-eth1.txt": [VALID_LINE, "x"],
        "s1-eth1234567890_in.txt": [VALID_LINE],
        "S1-eth1_in.txt": [VALID_LINE, "x"],
        "-eth1_in.txt": [VALID_LINE],
        "s1-eth1_in.TXT": [VALID_LINE],
    }


def _make_documents():
    link_documents = (
        f'{{"topology": {{"switches": {{"s7": {{}}, "s1": {{}}}}, "links": [{links}]}}}}'
        for links in EDGE_CASE_LINKS
    )
    contents = [*EDGE_CASE_DOCUMENTS, *link_documents]
    edge_case_rows = [
        (f"{index}.json", NOON - timedelta(hours=index % 3), text)
        for index, text in enumerate(contents)
    ]
    return [
        *edge_case_rows,
        ("diamond.json", NOON, json.dumps({"topology": DIAMOND_TOPOLOGY})),
    ]


def make_edge_case_tables():
    rng = random.Random(7)
    packets = _packets(rng)
    captures = _make_captures(rng)
    dumps = _make_dumps(rng)
    ingest_attempts = [
        (
            name,
            NOON + timedelta(seconds=rng.randint(0, 1)),
            rng.choice(["loaded", "failed", "skipped", "Loaded", None]),
        )
        for name in [*captures, *dumps, "gone.txt"]
        for _ in range(rng.randint(0, 3))
    ]
    flows = [row for row in packets[:300] if row["src_l4_port"] and row["dst_l4_port"]]
    return {
        "packets": packets,
        "switches": SWITCHES,
        "ports": PORTS,
        "links": LINKS,
        "end_hosts": [
            (1, "h1", "10.0.0.1", "00:00:00:00:00:0A"),
            (2, "h3", "10.0.0.1", "00:00:00:00:00:100"),
            (5, "h4", None, "00:00:00:00:00:04\n"),
        ],
        "capture_files": [(name, NOON, content) for name, content in captures.items()],
        "dump_lines": [
            (name, n, line, NOON)
            for name, lines in dumps.items()
            for n, line in enumerate(lines, start=1)
        ],
        "topology_files": _make_documents(),
        "ingest_log": ingest_attempts,
        "flow_labels": [
            {**row, "app_class": rng.choice(["web", "web", "rpc", None])}
            for row in flows
        ],
    }
