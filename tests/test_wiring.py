import json

import pytest

from hopscope.queries import topology
from tests.support import plain_topology
from tests.support.awkward import NOON
from tests.support.tables import (
    assert_same_rows,
    packet,
    read_stored_rows,
    write_tables,
)

REBUILT_TOPOLOGY = {
    "switches": {"s1": {}, "s2": {}, "s3": {}},
    "links": [
        ["h7", "s1"],
        ["s1", "s2", {"bw": 10}],
        ["s1", "r1", {"bw": 1}],
        ["s2", "s3"],
    ],
}


@pytest.fixture(scope="module")
def rebuilt_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("rebuilt"),
        switches=[(1, "s1"), (2, "s2")],
        ports=[(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 1, 3), (5, 2, 2), (6, 2, 3)],
        links=[
            (1, 1, 1, "host-switch", None),
            (2, 2, 3, "switch-switch", 4),
            (3, 5, 5, "switch-host", None),
        ],
        topology_files=[
            ("rebuilt.json", NOON, json.dumps({"topology": REBUILT_TOPOLOGY})),
            ("unfinished.json", NOON, "{"),
        ],
        packets=[
            packet(1, "in"),
            packet(2, "out"),
            packet(3, "in"),
            packet(5, "out"),
            packet(3, "out"),
        ],
    )


def get_expected_ports(data_dir):
    """Map (switch name, port number) to (peer, bandwidth) using the latest valid topology document."""
    expected_ports = {}
    for document in [
        doc for doc in plain_topology.documents(data_dir) if doc["status"] == "valid"
    ][-1:]:
        port_numbers = iter(port["port_number"] for port in document["ports"])
        for edge in document["edges"]:
            ends = [
                (node, next(port_numbers) if node[:1] == "s" else None)
                for node in (edge["node1"], edge["node2"])
            ]
            for local_end, (node, peer_port) in zip(ends, reversed(ends)):
                if local_end[1]:
                    expected_ports[local_end] = (
                        f"{node}-eth{peer_port}" if peer_port else node
                    ), plain_topology.bandwidth(edge["bw"])
    return expected_ports


def get_stored_ports(data_dir):
    """Map (switch name, port number) to (peer, bandwidth) using the stored tables."""
    switch_names = {
        row["id"]: row["name"] for row in read_stored_rows(data_dir, "switches")
    }
    matched_ports = (
        row
        for row in read_stored_rows(data_dir, "ports")
        if row["switch_id"] in switch_names
    )
    port_keys = {
        row["id"]: (switch_names[row["switch_id"]], row["port_number"])
        for row in matched_ports
    }
    links_by_port = {}
    for link in sorted(read_stored_rows(data_dir, "links"), key=lambda row: row["id"]):
        for local_id, peer_id in (
            (link["port1_id"], link["port2_id"]),
            (link["port2_id"], link["port1_id"]),
        ):
            peer_label = (
                "{}-eth{}".format(*port_keys[peer_id]) if peer_id in port_keys else None
            )
            peer_by_link_type = {
                "switch-switch": peer_label,
                "host-switch": "host",
                "switch-host": "host",
            }
            links_by_port.setdefault(
                local_id, (peer_by_link_type.get(link["link_type"]), link["bandwidth"])
            )
    return {
        key: links_by_port.get(port_id, (None, None))
        for port_id, key in port_keys.items()
    }


def test_drift_classifies_each_change_type(spark, rebuilt_dir):
    assert sorted(topology.topology_drift(spark, rebuilt_dir).collect()) == [
        ("s1", 1, "none", "host", "h7", None, None),
        ("s1", 2, "rerated", "s2-eth1", "s2-eth1", 4, 10),
        ("s1", 3, "none", None, "r1", None, 1),
        ("s2", 1, "rerated", "s1-eth2", "s1-eth2", 4, 10),
        ("s2", 2, "rewired", "host", "s3-eth1", None, None),
        ("s2", 3, "removed", None, None, None, None),
        ("s3", 1, "added", None, "s2-eth2", None, None),
    ]


def test_drift_compares_stored_ports_with_topology_document(spark, data_dir):
    stored = get_stored_ports(data_dir)
    described = get_expected_ports(data_dir)
    columns = (
        "switch_name",
        "port_number",
        "stored_peer",
        "stored_bandwidth",
        "described_peer",
        "described_bandwidth",
    )
    expected = [
        dict(
            zip(
                columns,
                (
                    *port,
                    *stored.get(port, (None, None)),
                    *described.get(port, (None, None)),
                ),
            )
        )
        for port in stored | described
    ]
    assert_same_rows(topology.topology_drift(spark, data_dir).drop("change"), expected)
