"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the edge count
never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.groups import with_group_aggregates
from shelfwatch.storage.scratch import checkpoint


def connected_components(
    pairs_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by its smallest node."""
    edges_df = checkpoint(
        pairs_df.filter(F.col(left_col) != F.col(right_col)).select(
            F.greatest(left_col, right_col).alias("high"),
            F.least(left_col, right_col).alias("low"),
        )
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            F.expr("count(*) AS degree"),
            F.expr("bool_or(neighbour < node) AS has_smaller"),
        )
    )
    return degrees_df.filter("has_smaller AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df),
        ["node"],
        "neighbour",
        smallest=(F.min, "neighbour"),
    )
    return (
        neighbours_df.filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, smallest) AS low")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(
        edges_df, ["high"], "low", smallest=(F.min, "low")
    )
    return neighbours_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
