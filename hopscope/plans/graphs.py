"""Iterative graph algorithms over edge tables with the columns ``node`` and ``neighbour``.

Neighbours are always aggregated, never collected, and the edges of high-degree nodes are salted in joins.
Iterations are materialised in the shared folder, which keeps plans short and limits recomputation after executor loss.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from hopscope.plans.crowding import broadcast_if_small, lookup_join, make_lookup_joiner
from hopscope.plans.lineage import checkpoint_df, checkpoint_and_count, scratch_table
from hopscope.plans.shaping import union_all

WALK_STEPS_PER_CHECKPOINT = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, preserving other columns."""
    directions = array(
        struct("node", "neighbour"),
        struct(col("neighbour").alias("node"), col("node").alias("neighbour")),
    )
    return edges.select(
        inline(directions),
        *(name for name in edges.columns if name not in ("node", "neighbour")),
    )


def breadth_first_search(
    initial_frontier: DataFrame, expand: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run multiple searches of an undirected graph at once and return all levels, numbered by ``hops`` from 1.

    A frontier has one row per ``search`` and ``node``. ``expand`` advances it by one edge, keeping the same
    schema, and must not return a search to its source node. Nodes that a search has already visited are dropped.
    """
    frontier, size = checkpoint_and_count(initial_frontier)
    levels, sizes = [frontier], [size]
    while size:
        # In an undirected graph, an edge can only lead back to the last two levels.
        visited = broadcast_if_small(
            union_all(levels[-2:]).select("search", "node"), sum(sizes[-2:])
        )
        frontier, size = checkpoint_and_count(
            expand(frontier).join(visited, ["search", "node"], "left_anti")
        )
        levels.append(frontier)
        sizes.append(size)
    return union_all(
        [
            frontier.withColumn("hops", lit(hops))
            for hops, frontier in enumerate(levels, start=1)
        ]
    )


def traverse_chains(
    start_nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes`` along ``edges``.

    Edges must be acyclic, with at most one ``neighbour`` per key and node. Pointer jumping doubles the stride in each
    iteration, so a chain of n nodes takes about log2(n) iterations.
    """
    reached, edges = start_nodes, scratch_table(edges)
    while not edges.isEmpty():
        node_and_neighbour = explode(array_compact(array("node", "neighbour"))).alias(
            "node"
        )
        reached = reached.join(edges, [*keys, "node"], "left").select(
            *keys, node_and_neighbour
        )
        next_hops = edges.withColumnRenamed("node", "via")
        edges = scratch_table(
            edges.withColumnRenamed("neighbour", "via")
            .join(next_hops, [*keys, "via"])
            .drop("via")
        )
    return reached


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader`` (lowest hash among itself and its neighbours) and offset from it (``height``)."""
    schema = "struct<priority: bigint, leader: string, height: double>"
    self_candidate = struct(xxhash64(lit(str(seed)), "node"), "node", lit(0.0))
    min_neighbour = F.min(
        struct(xxhash64(lit(str(seed)), "neighbour"), "neighbour", -col("rise"))
    )
    leaders = edges.groupBy("node").agg(
        least(self_candidate.cast(schema), min_neighbour.cast(schema)).alias("winner")
    )
    return leaders.select("node", "winner.leader", "winner.height")


def propagate_leaders(
    leaders: DataFrame, parents: DataFrame, max_nodes: int
) -> DataFrame:
    """Replace each leader with its own leader in ``parents``, if any, and add up the offsets."""
    joined = lookup_join(
        leaders,
        parents.toDF("leader", "top", "above_top"),
        "leader",
        max_nodes,
        "node",
        "left",
    )
    offset = col("height") + coalesce("above_top", lit(0.0))
    return joined.select(
        "node", coalesce("top", "leader").alias("leader"), offset.alias("height")
    )


def contract_edges(edges: DataFrame, leaders: DataFrame, max_nodes: int) -> DataFrame:
    """Return the edges between distinct leaders, merging parallel edges by their weighted mean ``rise``."""
    for end, other_end in (("node", "neighbour"), ("neighbour", "node")):
        edges = lookup_join(
            edges,
            leaders.toDF(end, f"{end}_leader", f"{end}_height"),
            end,
            max_nodes,
            other_end,
        )
    offset = col("node_height") + col("rise") - col("neighbour_height")
    return (
        edges.filter(col("node_leader") != col("neighbour_leader"))
        .groupBy(
            col("node_leader").alias("node"), col("neighbour_leader").alias("neighbour")
        )
        .agg(
            (F.sum(offset * col("weight")) / F.sum("weight")).alias("rise"),
            F.sum("weight").alias("weight"),
        )
    )


def connected_components_with_offsets(edges: DataFrame) -> DataFrame:
    """Find connected components over edges that carry the neighbour's offset from the node (``rise``) and a ``weight``.

    Nodes are strings and every edge must appear in both directions. Returns each ``node`` with its component's
    ``leader`` and its offset from that leader (``height``). Each round merges every node into the neighbour with the
    lowest hash, which shrinks any graph, including long chains, by a constant factor (randomised contraction;
    Bögeholz, Brand and Todor, 2020).
    """
    rounds = []
    edges, edge_count = checkpoint_and_count(edges)
    while edge_count or not rounds:
        leaders = scratch_table(_find_min_hash_neighbours(edges, seed=len(rounds)))
        rounds.append((leaders, edge_count))
        edges, edge_count = checkpoint_and_count(
            contract_edges(edges, leaders, edge_count)
        )
    resolved, max_nodes = rounds.pop()
    for leaders, edge_count in reversed(rounds):
        resolved = propagate_leaders(leaders, resolved, max_nodes)
        max_nodes = edge_count
    return resolved


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected graph with the ``leader`` that identifies its component."""
    zero_offset_edges = symmetrize_edges(edges.distinct()).withColumns(
        {"rise": lit(0.0), "weight": lit(1)}
    )
    return connected_components_with_offsets(zero_offset_edges).drop("height")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node``'s ``score`` after exactly ``iterations`` steps of PageRank over edges with a ``weight``.

    The uniformly distributed mass (teleportation and the scores of dangling nodes) would normally need a global sum
    in every iteration. Because the iteration is linear, it is enough to propagate one unit of mass per node along the
    edges and weight the walks of each length afterwards.
    """
    edges, edge_count = checkpoint_and_count(edges)
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("sent"))
    share = (col("weight") / col("sent") * damping).alias("share")
    transitions = checkpoint_df(
        lookup_join(edges, out_weights, "node", edge_count, "neighbour").select(
            "node", "neighbour", share
        )
    )
    nodes = edges.select(explode(array("node", "neighbour")).alias("node")).distinct()
    initial_mass, node_count = checkpoint_and_count(
        nodes.withColumns({"mass": lit(1.0), "length": lit(0)})
    )
    join_transitions = make_lookup_joiner(transitions, "node", node_count, "neighbour")
    incoming_mass = F.sum(col("mass") * col("share")).alias("mass")

    walks = [initial_mass]
    for completed_steps in range(0, iterations, WALK_STEPS_PER_CHECKPOINT):
        walk = walks[-1].filter(col("length") == completed_steps)
        batch = []
        for length in range(
            completed_steps + 1,
            min(completed_steps + WALK_STEPS_PER_CHECKPOINT, iterations) + 1,
        ):
            # Filter explicitly: the next join would add this filter to its copy of the step only, so both would run.
            contributions = join_transitions(walk).filter(col("neighbour").isNotNull())
            walk = contributions.groupBy(col("neighbour").alias("node")).agg(
                incoming_mass
            )
            batch.append(walk.withColumn("length", lit(length)))
        walks.append(checkpoint_df(union_all(batch)))

    all_walks = union_all(walks)
    mass_by_length = dict(
        all_walks.groupBy("length").agg(F.sum("mass")).take(iterations + 1)
    )
    weights = lit(
        _compute_teleport_weights(
            [mass_by_length.get(length, 0.0) for length in range(iterations + 1)]
        )
    )
    return all_walks.groupBy("node").agg(
        F.sum(col("mass") * weights[col("length")]).alias("score")
    )


def _compute_teleport_weights(mass_by_length: list[float]) -> list[float]:
    """Return the per-node share of the mass not propagated along edges in each iteration, latest iteration first."""
    node_count, *walk_masses = mass_by_length
    weights: list[float] = []
    for _ in mass_by_length:
        propagated_mass = sum(
            weight * mass for weight, mass in zip(weights, walk_masses)
        )
        weights.insert(0, (1 - propagated_mass) / max(node_count, 1))
    return weights
