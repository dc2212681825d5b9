from collections import Counter, defaultdict

import pytest

from hopscope.plans.graphs import symmetrize_edges, connected_components, page_rank
from hopscope.queries import addresses
from hopscope.schemas import FLOW_KEY
from tests.support.tables import assert_same_rows, read_stored_rows


def read_flows(data_dir):
    flows = {
        tuple(row[name] for name in FLOW_KEY)
        for row in read_stored_rows(data_dir, "packets")
    }
    return [flow for flow in flows if None not in flow]


def read_switch_edges(data_dir):
    switch_names = {
        row["id"]: row["name"] for row in read_stored_rows(data_dir, "switches")
    }
    switch_by_port = {
        row["id"]: switch_names.get(row["switch_id"])
        for row in read_stored_rows(data_dir, "ports")
    }
    edges = {}
    for link in sorted(read_stored_rows(data_dir, "links"), key=lambda row: row["id"]):
        ports = link["port1_id"], link["port2_id"]
        endpoints = tuple(map(switch_by_port.get, ports))
        if (
            link["link_type"] == "switch-switch"
            and None not in endpoints
            and endpoints[0] != endpoints[1]
        ):
            edges.setdefault(
                frozenset(ports), {**link, "ends": endpoints, "ports": ports}
            )
    return list(edges.values())


def find_shortest_paths(edges, source):
    """Return all shortest paths from ``source`` as lists of edges, keyed by target."""
    paths_by_target = frontier = {source: [[]]}
    while frontier:
        next_frontier = defaultdict(list)
        for edge in edges:
            for node, neighbour in (edge["ends"], edge["ends"][::-1]):
                if node in frontier and neighbour not in paths_by_target:
                    next_frontier[neighbour] += [
                        [*path, edge] for path in frontier[node]
                    ]
        paths_by_target, frontier = paths_by_target | next_frontier, next_frontier
    return {
        target: paths for target, paths in paths_by_target.items() if target != source
    }


def test_address_components_match_reference(spark, data_dir):
    components = {}
    for source, target, *_ in read_flows(data_dir):
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        {"address": address, "component": min(members), "component_size": len(members)}
        for address, members in components.items()
    ]
    assert_same_rows(addresses.address_components(spark, data_dir), expected)


def test_handles_long_chains_and_hubs_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("hopscope.plans.crowding.BROADCAST_ROWS", 1_000)
    chain_df = spark.range(1_000).selectExpr(
        "string(id) AS node", "string(id + 1) AS neighbour"
    )
    star_df = spark.range(5_000, 45_000).selectExpr(
        "'hub' AS node", "string(id) AS neighbour"
    )
    sizes_df = connected_components(chain_df.union(star_df)).groupBy("leader").count()
    assert sorted(row["count"] for row in sizes_df.collect()) == [1_001, 40_001]

    scores = dict(
        page_rank(
            symmetrize_edges(star_df).selectExpr("*", "1 AS weight"),
            iterations=1,
            damping=0.5,
        ).collect()
    )
    assert scores["hub"] == pytest.approx(0.5) and scores["5000"] == pytest.approx(
        0.5 / 40_000
    )


def test_address_pagerank_matches_reference(spark, data_dir):
    weights = Counter(flow[:2] for flow in read_flows(data_dir) if flow[0] != flow[1])
    out_weights = Counter(source for source, _ in weights.elements())
    nodes = {node for pair in weights for node in pair}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    expected = [{"address": node, "score": score} for node, score in scores.items()]
    assert_same_rows(addresses.address_rank(spark, data_dir), expected, tolerance=1e-13)
