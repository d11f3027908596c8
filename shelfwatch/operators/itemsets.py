"""Level-wise frequent itemset mining over up to 63 items, using aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.joins import semi_join, union_by_name
from shelfwatch.storage.scratch import stage


def find_frequent_itemsets(baskets_df: DataFrame, min_count: int) -> DataFrame:
    """Return ``bits`` and ``count`` for each non-empty itemset in at least ``min_count`` baskets.

    Each input row is a basket whose items are encoded in the ``bits`` bitmask. Each iteration holds
    the frequent itemsets of one size with their distinct basket suffixes (``rest``): the items of a
    containing basket above the itemset's highest item. Grouping by both itemset and suffix avoids
    skew, even when an item appears in every basket.
    """
    suffixes_df = (
        baskets_df.groupBy(F.col("bits").alias("rest"))
        .count()
        .withColumn("bits", F.lit(0))
    )
    frequent_dfs = []
    while not (frequent_dfs and frequent_dfs[-1].isEmpty()):
        candidates_df = stage(
            suffixes_df.withColumn("item", F.expr("explode(sequence(0, 62))"))
            .filter("bit_get(rest, item) = 1")
            .groupBy(
                F.expr("bits | shiftleft(1L, item) AS bits"),
                F.expr("rest & shiftleft(-2L, item) AS rest"),
            )
            .agg(F.expr("sum(count) AS count")),
            "item-sets",
        )
        support_df = candidates_df.groupBy("bits").agg(F.expr("sum(count) AS count"))
        frequent_dfs.append(
            stage(support_df.filter(F.col("count") >= min_count), "frequent-sets")
        )
        suffixes_df = semi_join(
            candidates_df.filter("rest != 0"), frequent_dfs[-1], ["bits"]
        )
    return union_by_name(*frequent_dfs)
