"""Select the best conversation paths from reply trees.

Paths are found by pointer jumping with iterative self-joins. Each iteration doubles the distance to the ancestor, so
a tree of depth d takes about log2(d) iterations. Intermediate rows hold only ids and sums, never texts or lists.
Join keys of messages with many descendants are salted in every iteration to avoid skew. Texts are read only once
the paths are known, and are shuffled directly to their conversation's partition.
"""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lag,
    lit,
    nanvl,
    row_number,
    struct,
)

from hopscope.plans.crowding import broadcast_if_small, detect_hot_keys, lookup_join
from hopscope.plans.lineage import scratch_table
from hopscope.plans.shaping import union_all


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (``conv_id``, ``turn``, ``role``, ``text``) to linear reply trees.

    Every row, including duplicates, becomes a reply to the previous one. Ties on turn are broken by role, then text,
    with nulls last. ``message_id`` combines the turn and the row number within it, so only tied texts are sorted.
    """
    keyed = turns.select(
        struct("conv_id", "turn").alias("slot"), "conv_id", "turn", "role", "text"
    )
    tied_keys = scratch_table(
        keyed.groupBy("slot").count().filter("count > 1").select("slot")
    )
    numbered = keyed.withColumn("place", lit(1))
    if tie_count := tied_keys.count():
        tied_keys = broadcast_if_small(tied_keys, tie_count)
        tie_window = Window.partitionBy("slot").orderBy(
            asc_nulls_last("role"), asc_nulls_last("text")
        )
        tied_rows = keyed.join(tied_keys, "slot", "left_semi").withColumn(
            "place", row_number().over(tie_window)
        )
        numbered = numbered.join(tied_keys, "slot", "left_anti").union(tied_rows)
    parent_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "place")
    )
    return numbered.withColumn("message_id", struct("turn", "place")).select(
        "conv_id",
        "message_id",
        parent_id.alias("parent_id"),
        lit(0.0).alias("score"),
        "role",
        "text",
    )


def _node_key(id_col: str) -> Column:
    """Build a struct join key for a message. Unlike two separate columns, it matches when ``conv_id`` is null."""
    return struct("conv_id", col(id_col).alias("message_id"))


def _join_ancestors(
    nodes: DataFrame, ancestors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the ancestor key ``above``. ``ancestors`` is unbounded in size, so it is never broadcast."""
    return lookup_join(
        nodes, ancestors, "above", most_keys=sys.maxsize, spread_by="node", how=how
    )


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``length`` and ``total`` score of the path from a root to each ``node``, and the jump tables.

    Jump table k maps each node to its 2^k-th ancestor (``above``), if it has one.
    """
    iterations = [nodes]
    jump_tables = []
    pending_count = None
    while True:
        resolved = union_all([df.filter("above IS NULL") for df in iterations])
        pending = iterations[-1].filter("above IS NOT NULL")
        previous_count = pending_count
        pending_count = pending.count()
        # In a forest, every iteration resolves some node. If none does, the remaining nodes are on or below a cycle.
        if pending_count in (0, previous_count):
            return resolved, jump_tables
        jump_tables.append(pending.select("node", "above"))
        ancestors = resolved.union(pending).toDF(
            "above", "further", "length_above", "total_above"
        )
        extended_paths = _join_ancestors(pending, ancestors).selectExpr(
            "node",
            "further AS above",
            "length + length_above AS length",
            "total + total_above AS total",
        )
        iterations.append(scratch_table(extended_paths))


def _select_path_nodes(messages: DataFrame, paths_per_tree: int) -> DataFrame:
    """Return each ``node`` on the selected paths, with its ``position`` and the path's ``rank`` and ``path_score``."""
    parent_id = (
        col("parent_id").cast(messages.schema["message_id"].dataType).alias("parent_id")
    )
    deduplicated = scratch_table(
        messages.groupBy("conv_id", "message_id")
        .agg(F.max(struct("score", parent_id)).alias("best"))
        .select("conv_id", "message_id", "best.*")
    ).withColumn("node", _node_key("message_id"))
    replies = deduplicated.select(
        "node", "score", _node_key("parent_id").alias("above")
    )
    linked = _join_ancestors(
        replies, deduplicated.selectExpr("node AS above", "true AS has_parent"), "left"
    )
    nodes = scratch_table(
        linked.selectExpr(
            "node",
            "if(has_parent, above, NULL) AS above",
            "1L AS length",
            "score AS total",
        )
    )
    root_paths, jump_tables = _compute_root_paths(nodes)

    parent_nodes = nodes.select(col("above").alias("node")).dropna().distinct()
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("path_score"), desc("length"), "node"
    )
    path_nodes = (
        root_paths.join(parent_nodes, "node", "left_anti")
        .select(
            "node",
            "node.conv_id",
            "length",
            (col("total") / col("length")).alias("path_score"),
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= paths_per_tree)
        .select("node", col("length").alias("position"), "rank", "path_score")
    )
    # Each distance from a leaf is a unique sum of distinct powers of two, so every ancestor is reached exactly once.
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            col("above").alias("node"), (col("position") - 2**level).alias("position")
        )
        node_and_ancestor = inline(array(struct("node", "position"), ancestor))
        path_nodes = (
            path_nodes.join(jump_table, "node", "left")
            .select(node_and_ancestor, "rank", "path_score")
            .filter("position > 0")
        )
    return path_nodes


def _join_message_contents(path_nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Attach role and text to path nodes, using a shuffle by ``conv_id`` that downstream formatting reuses.

    Skewed conversations are first filtered to their path nodes, with their messages spread across multiple tasks.
    """
    key_cols = ("conv_id", "message_id")
    best_content = F.max("content").alias("content")
    contents = messages.select(
        *key_cols, struct("score", "role", "text").alias("content")
    )
    if (is_hot_key := detect_hot_keys(messages, ["conv_id"])) is not None:
        path_nodes = scratch_table(path_nodes)
        candidates = (
            contents.filter(is_hot_key)
            .groupBy(_node_key("message_id").alias("node"))
            .agg(best_content)
        )
        contents = contents.filter(~is_hot_key).union(
            candidates.join(path_nodes, "node", "left_semi").select("node.*", "content")
        )
    path_positions = path_nodes.select(
        "node.*", struct("rank", "position", "path_score").alias("place")
    )
    # A join would require a shuffle on both keys, whereas an aggregate only needs partitioning by conv_id.
    return (
        contents.unionByName(path_positions, allowMissingColumns=True)
        .repartition("conv_id")
        .groupBy(*key_cols)
        .agg(best_content, collect_list("place").alias("places"))
        .select(
            "conv_id", inline("places"), "message_id", "content.role", "content.text"
        )
    )


def select_best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Return the messages on the top ``paths_per_tree`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``. Paths are ranked by
    mean message score; ties go to the longer path, then to the smaller leaf id. Returns one row per message of
    each selected path: ``conv_id``, ``rank`` and ``position`` (both 1-based), ``path_score``, ``message_id``, ``role``
    and ``text``.

    A null or NaN score counts as 0, and a null ``conv_id`` is treated as a regular conversation. A message whose
    parent is null or missing is a root. Messages with a null id, or on or below a cycle, are excluded. Rows that
    share an id are deduplicated by keeping the highest score. On a tie, the message takes the maximum parent id
    and, independently, the maximum (role, text) pair.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    messages = messages.filter("message_id IS NOT NULL").withColumn("score", score)
    return _join_message_contents(
        _select_path_nodes(messages, paths_per_tree), messages
    )
