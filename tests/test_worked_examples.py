"""Small test cases with hand-computed results. Topology: two switches joined by two links, with a host on s1 port 1."""

import pytest

from hopscope.queries import flows, reports, tcp
from tests.support.tables import packet, write_tables

REVERSE_FLOW = {
    "src_ip": "10.0.0.2",
    "dst_ip": "10.0.0.1",
    "src_l4_port": 5001,
    "dst_l4_port": 40000,
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, packets, *columns, **options):
        data_dir = write_tables(
            tmp_path,
            packets=packets,
            switches=[(1, "s1"), (2, "s2")],
            ports=[(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 1), (5, 2, 2)],
            links=[(1, 2, 4, "switch-switch"), (2, 3, 5, "switch-switch")],
        )
        return sorted(
            query(spark, data_dir, **options).select(*columns or "*").collect()
        )

    return run_query


def at(us, port=1, direction="out", **values):
    return packet(port, direction, timestamp_seconds=us / 1e6, **values)


def test_handshakes(run):
    def make_reply(us, client_port, flags, **values):
        return at(
            us,
            **REVERSE_FLOW | {"dst_l4_port": client_port},
            tcp_flags=flags,
            ack=1,
            **values,
        )

    packets = [
        *(
            at(100, src_l4_port=port, tcp_flags="[SYN]", mss=1460, sack_perm=True)
            for port in (1, 2, 3)
        ),
        at(130, src_l4_port=1, tcp_flags="[SYN]"),
        make_reply(150, 1, "[SYN,", mss=1400),
        make_reply(160, 1, "[RST]"),
        make_reply(100, 2, "[RST,"),
        make_reply(99, 3, "[SYN,"),
    ]
    assert run(
        tcp.tcp_handshakes,
        packets,
        "src_l4_port",
        "syn_us",
        "outcome",
        "reply_us",
        "mss",
        "sack_perm",
    ) == [
        (1, 100, "accepted", 50, 1400, False),
        (2, 100, "refused", 0, None, None),
        (3, 100, "unanswered", None, None, None),
    ]


def test_round_trip_times(run):
    probes = [
        at(us, 1, "in", tsval=tsval, payload_length=9)
        for us, tsval in ((100, 7), (120, 7), (200, 8), (300, 9))
    ]
    ignored_probes = [
        at(0, 2, "in", tsval=7, payload_length=9),
        at(0, 1, "in", tsval=8, payload_length=0),
    ]
    echoes = [
        at(us, port, tsecr=tsecr, **REVERSE_FLOW)
        for us, port, tsecr in ((140, 1, 7), (150, 1, 7), (290, 1, 8))
    ]
    ignored_echoes = [
        at(299, 1, tsecr=9, **REVERSE_FLOW),
        at(310, 2, tsecr=9, **REVERSE_FLOW),
    ]
    packets = probes + ignored_probes + echoes + ignored_echoes
    assert run(tcp.tcp_round_trips, packets) == [
        ("10.0.0.1", "10.0.0.2", 2, 40, 40, 90)
    ]


def test_retransmissions(run):
    segments = [(1, 10), (21, 10), (11, 10), (21, 7), (1, 0), (31, 10)]
    packets = [packet(seq=seq, payload_length=length) for seq, length in segments]
    reloaded_packet = packet(seq=1, payload_length=10, packet_number=1)
    count_columns = (
        "segment_count",
        "repeated_count",
        "out_of_order_count",
        "repeated_bytes",
    )
    assert run(
        tcp.tcp_retransmissions, [*packets, reloaded_packet], *count_columns
    ) == [(5, 1, 1, 7)]


def test_queue_delay(run):
    observed = [
        (100, 1, "in"),
        (300, 1, "in"),
        (199, 4, "in"),
        (200, 2, "out"),
        (290, 2, "out"),
    ]
    packets = [
        at(*row, tsval=1, tsecr=1, payload_length=1)
        for row in [*observed, (1_000_300, 2), (1_000_301, 3)]
    ]
    assert run(tcp.switch_queue_delay, packets) == [
        ("s1", 2, 3, 3, (100 - 10 + 1_000_000) / 3, 1_000_000),
        ("s1", 3, 1, 0, None, None),
    ]


def test_path_changes(run):
    rerouted_flow = [
        at(us, port)
        for us, port in ((0, 2), (50_000, 3), (100_001, 2), (200_000, 2), (200_000, 3))
    ]
    assert run(
        flows.flowlet_path_changes, [*rerouted_flow, at(0, 2, src_l4_port=9)]
    ) == [("s1", 2, 1, 2, 1, 2)]


@pytest.mark.parametrize("per_switch, starts", [(False, [1, 0, 0]), (True, [1, 1, 1])])
def test_other_hop_masks_flowlet_gap_unless_partitioned_by_switch(
    run, per_switch, starts
):
    packets = [at(0, 2), at(40_000, 5), at(80_000, 2)]
    assert run(reports.flowlet_count, packets, per_switch=per_switch) == [
        (sum(starts),)
    ]
    assert run(
        flows.flowlet_marks, packets, "id", "is_new_flowlet", per_switch=per_switch
    ) == [*enumerate(starts, 1)]
