"""Firm keys that probably name one firm, and the watchlist with such keys merged.

Both sides of every join here grow with the number of firms, so all are sorted and merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.firms import flag_priority, is_known_firm
from shelfwatch.layers import briefing, gold
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.edit_pairs import find_pairs_within_two_edits
from shelfwatch.operators.groups import with_group_aggregates
from shelfwatch.operators.joins import union_by_name
from shelfwatch.rules import DEFAULT_RULES, Rules
from shelfwatch.storage.scratch import stage

# In order of precedence, for a pair that is linked in more than one way.
LINK_TYPES = ("prefix", "dba", "typo")


def find_alias_candidates(firms: DataFrame) -> DataFrame:
    """Pairs of known firm keys from one state that differ as shortened name, trade name or typo.

    In a ``prefix`` link one key is the first words of the other, in a ``dba`` link it is what
    follows "dba" in the other, and in a ``typo`` link the keys are at most two edits apart.
    """
    located = firms.filter(is_known_firm() & F.isnotnull("firm_state"))
    keys = stage(located.select("firm_key", "firm_state"), "firm-keys")
    typos = find_pairs_within_two_edits(keys, "firm_state", "firm_key").selectExpr(
        "text_a AS key_a",
        "text_b AS key_b",
        "block AS firm_state",
        "'typo' AS link_kind",
    )
    precedence = F.array_position(F.lit(list(LINK_TYPES)), F.col("link_kind"))
    return (
        union_by_name(_find_prefix_and_dba_links(keys), typos)
        .groupBy("key_a", "key_b", "firm_state")
        .agg(F.min_by("link_kind", precedence).alias("link_kind"))
    )


def cluster_firm_aliases(recalls: DataFrame, links: DataFrame) -> DataFrame:
    """Every firm key with the cluster that chains of links put it in.

    A cluster is named after its member with most recalls; a key without links is its own.
    """
    components = connected_components(links, "key_a", "key_b").withColumnRenamed(
        "node", "firm_key"
    )
    members = (
        recalls.groupBy("firm_key")
        .agg(F.expr("count(*) AS recalls"))
        .join(components.hint("merge"), "firm_key", "left")
        .withColumn("component", F.coalesce("component", "firm_key"))
    )
    totals = with_group_aggregates(
        stage(members, "cluster-members"),
        ["component"],
        "firm_key",
        largest=(F.min, F.expr("struct(-recalls, firm_key)")),
        cluster_size=(F.sum, F.lit(1)),
        cluster_recalls=(F.sum, "recalls"),
    )
    return totals.selectExpr(
        "firm_key",
        "recalls",
        "largest.firm_key AS cluster_key",
        "cluster_size",
        "cluster_recalls",
    )


def build_cluster_watchlist(
    firm_years: DataFrame, clusters: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The watchlist of clusters, marking those flagged worse than any of their members alone."""
    members = stage(
        gold.firm_trend(firm_years, rules)
        .join(clusters.drop("recalls").hint("merge"), "firm_key")
        .select(
            *gold.FIRM_YEAR_KEYS,
            "recalls",
            "class_i",
            "firm_flag",
            "cluster_key",
            "cluster_size",
        ),
        "member-years",
    )
    unmerged = (
        briefing.get_latest_per_firm(members)
        .groupBy(F.col("cluster_key").alias("firm_key"))
        .agg(
            F.min_by("firm_flag", flag_priority("firm_flag")).alias("worst_member_flag")
        )
    )
    cluster_years = members.groupBy(
        F.col("cluster_key").alias("firm_key"), "cluster_size", "initiated_year"
    ).agg(F.expr("sum(recalls) AS recalls"), F.expr("sum(class_i) AS class_i"))
    latest = briefing.get_latest_per_firm(gold.firm_trend(cluster_years, rules))
    return briefing.rank_firms(latest.join(unmerged.hint("merge"), "firm_key")).select(
        "watch_rank",
        F.col("firm_key").alias("cluster_key"),
        "cluster_size",
        "initiated_year",
        "recalls",
        "class_i",
        "recalls_rolling_3yr",
        "firm_flag",
        "worst_member_flag",
        (flag_priority("firm_flag") < flag_priority("worst_member_flag")).alias(
            "escalated"
        ),
    )


def _find_prefix_and_dba_links(keys: DataFrame) -> DataFrame:
    """Look up each key's leading words, and what follows each "dba", among its state's keys."""
    cuts = keys.selectExpr(
        "firm_key AS longer", "firm_state", "split(firm_key, ' ') AS words"
    )
    parts = cuts.selectExpr(
        "*", "posexplode(slice(words, 1, size(words) - 1))"
    ).selectExpr(
        "longer",
        "firm_state",
        """stack(2,
                 'prefix', substring_index(longer, ' ', pos + 1),
                 'dba', if(col = 'dba' AND pos > 0,
                           substring_index(longer, ' ', pos + 1 - size(words)), NULL)
           ) AS (link_kind, firm_key)""",
    )
    # Stored keys compress so well that their file size would pass for a small broadcast.
    return parts.join(keys.hint("merge"), ["firm_key", "firm_state"]).selectExpr(
        "least(firm_key, longer) AS key_a",
        "greatest(firm_key, longer) AS key_b",
        "firm_state",
        "link_kind",
    )
