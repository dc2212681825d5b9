"""Reference implementation of topology validation and ID assignment, using Python's built-in JSON parser."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from tests.support.tables import read_stored_rows

LINK_TYPES = {"ss": "switch-switch", "hs": "host-switch", "sh": "switch-host"}


def _is_valid_link(entry):
    match entry:
        case [str(), str()]:
            return True
        case [str(), str(), dict() as options, *_]:
            bw = options.get("bw")
            return bw is None or (type(bw) in (int, float) and -(2**31) <= bw < 2**31)
    return False


def _validate_document(content):
    """Validate a topology document and return its status, switch names and links."""
    try:
        document = json.loads(content, parse_constant=int)
    except ValueError:
        return "bad_json", [], []
    if not isinstance(document, dict) or not isinstance(document.get("topology"), dict):
        return "bad_shape", [], []
    topology = {"switches": {}, "links": []} | document["topology"]
    switches = topology["switches"]
    links = topology["links"]
    if (
        not isinstance(switches, dict)
        or not isinstance(links, list)
        or not all(map(_is_valid_link, links))
    ):
        return "bad_shape", [], []
    nodes = {node for link in links for node in link[:2]}
    if any(node[:1] == "s" for node in nodes - set(switches)):
        return "undeclared_switch", [], []
    if any(node[:1] == "h" and not re.fullmatch("h[0-9]{1,9}", node) for node in nodes):
        return "bad_host", [], []
    return "valid", list(switches), links


def bandwidth(bw):
    return None if bw is None else int(Decimal(bw).quantize(1, ROUND_HALF_UP))


def _tables(switch_names, link_entries):
    endpoints = [
        (link_index, node)
        for link_index, entry in enumerate(link_entries, start=1)
        for node in entry[:2]
    ]
    switch_endpoints = [
        (link_index, node) for link_index, node in endpoints if node[:1] == "s"
    ]
    port_switches = [node for _, node in switch_endpoints]
    ports = [
        {
            "port_id": port_id,
            "switch_id": switch_names.index(node) + 1,
            "switch_name": node,
            "port_number": port_switches[:port_id].count(node),
            "description": "auto",
        }
        for port_id, node in enumerate(port_switches, start=1)
    ]
    links = []
    for link_index, entry in enumerate(link_entries, start=1):
        if link_type := LINK_TYPES.get(entry[0][:1] + entry[1][:1]):
            port_ids = [
                port_id
                for port_id, endpoint in enumerate(switch_endpoints, start=1)
                if endpoint[0] == link_index
            ]
            bw = (entry + [{}])[2].get("bw")
            links.append(
                {
                    "link_id": len(links) + 1,
                    "link_index": link_index,
                    "node1": entry[0],
                    "node2": entry[1],
                    "link_type": link_type,
                    "port1_id": port_ids[0],
                    "port2_id": port_ids[-1],
                    "bandwidth": bandwidth(bw),
                }
            )
    hosts = [
        {
            "name": name,
            "host_id": host_id,
            "mac_address": "00:" * 5 + format(int(name[1:]), "02x"),
        }
        for host_id, name in enumerate(
            dict.fromkeys(node for _, node in endpoints if node[:1] == "h"), start=1
        )
    ]
    switches = [
        {"switch_id": switch_id, "name": name}
        for switch_id, name in enumerate(switch_names, start=1)
    ]
    edges = [
        {
            "link_index": link_index,
            "node1": entry[0],
            "node2": entry[1],
            "bw": (entry + [{}])[2].get("bw"),
        }
        for link_index, entry in enumerate(link_entries, start=1)
    ]
    return {
        "edges": edges,
        "switches": switches,
        "ports": ports,
        "links": links,
        "hosts": hosts,
    }


def documents(data_dir):
    """Return each document with its validation status and derived tables, oldest first."""
    result = []
    for row in read_stored_rows(data_dir, "topology_files"):
        status, switch_names, links = _validate_document(row["content"])
        result.append({**row, "status": status, **_tables(switch_names, links)})
    return sorted(
        result, key=lambda document: (document["saved_at"], document["topology_file"])
    )
