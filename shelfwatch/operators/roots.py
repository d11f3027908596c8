"""Find each node's nearest root in a directed graph that may contain long paths and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.storage.scratch import checkpoint

# A node inherits its targets' edges only if its out-degree stays within this limit. Otherwise it
# keeps its current edges, which gives the same result but takes more iterations.
_MAX_SHORTCUT_EDGES = 64

# Longer than any acyclic path. Bounds edge lengths in cycles, where they double every iteration.
_MAX_PATH_LENGTH = 2**61


def find_nearest_roots(
    edges_df: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return each ``node`` with its nearest ``root`` and the distance to it as ``depth``.

    A root is a node with no outgoing edges. Ties go to the smallest root, and both columns are null
    if no root is reachable. In-degree is unbounded, but a node's outgoing edges must fit in a row.

    Each node tracks its best root so far and the edges that could still improve on it. Each
    iteration propagates the targets' best roots and applies pointer jumping, so a path takes a
    logarithmic number of iterations. The result is exact once no node improves.
    """
    endpoints_df = edges_df.selectExpr(
        f"stack(2, `{source_col}`, `{target_col}`, `{target_col}`, NULL) AS (node, target)"
    )
    nodes_df = checkpoint(
        endpoints_df.groupBy("node")
        .agg(F.collect_set("target").alias("targets"))
        .selectExpr(
            "node",
            "if(size(targets) = 0, named_struct('depth', 0L, 'root', node), NULL) AS best",
            "transform(targets, target -> named_struct('target', target, 'steps', 1L)) AS edges",
            "true AS improved",
        )
    )
    while _needs_iteration(nodes_df):
        converged_df = nodes_df.filter("size(edges) = 0").withColumn(
            "improved", F.lit(False)
        )
        nodes_df = checkpoint(
            converged_df.unionByName(_propagate_roots(nodes_df)).hint("rebalance")
        )
    return nodes_df.select("node", "best.root", "best.depth")


def _needs_iteration(nodes_df: DataFrame) -> bool:
    return bool(
        nodes_df.selectExpr("bool_or(improved) AND bool_or(size(edges) > 0)").first()[0]
    )


def _propagate_roots(nodes_df: DataFrame) -> DataFrame:
    targets_df = nodes_df.selectExpr(
        "node AS target", "best AS target_best", "edges AS target_edges"
    )
    candidates_df = (
        nodes_df.selectExpr("node", "best", "size(edges) AS fan_out", "inline(edges)")
        .join(targets_df, "target")
        .selectExpr(
            "node",
            "best",
            """if(target_best IS NULL, NULL,
                  named_struct('depth', target_best.depth + steps, 'root', target_best.root)
               ) AS offer""",
            f"""if(size(target_edges) <= greatest({_MAX_SHORTCUT_EDGES} DIV fan_out, 1),
                   transform(target_edges, edge ->
                       named_struct('target', edge.target, 'steps', edge.steps + steps)),
                   array(struct(target, steps))
                ) AS onward""",
        )
    )
    merged_df = candidates_df.groupBy("node", F.col("best").alias("previous")).agg(
        F.expr("min(offer) AS offer"),
        F.expr("sort_array(flatten(collect_list(onward))) AS onward"),
    )
    # Keep the shortest edge per target. Prune self-loops and edges no shorter than the best path.
    return merged_df.withColumn("best", F.least("previous", "offer")).selectExpr(
        "node",
        "best",
        f"""filter(onward, (edge, position) ->
                   edge.target != node
                   AND edge.target IS DISTINCT FROM get(onward, position - 1).target
                   AND edge.steps < coalesce(best.depth, {_MAX_PATH_LENGTH})
            ) AS edges""",
        "best IS DISTINCT FROM previous AS improved",
    )
