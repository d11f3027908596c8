"""Recall duration and backlog metrics, based on dates because the status field is unreliable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.rules import ONGOING

_HAS_VALID_SPAN = "initiated_on <= coalesce(terminated_on, initiated_on)"


def latest_load_date(reports: DataFrame) -> Column:
    """Return the latest load date as a scalar subquery, for use as ``as_of_date``."""
    return reports.selectExpr("date(max(landed_at))").scalar()


def audit_stale_ongoing(recalls: DataFrame, as_of_date: Column) -> DataFrame:
    """Count each firm's terminated recalls still marked Ongoing, and report the age of open ones."""
    ongoing = recalls.filter(F.col("status") == ONGOING).select(
        "firm_key",
        "is_class_i",
        F.isnull("terminated_on").alias("is_open"),
        F.datediff(as_of_date, "initiated_on").alias("age"),
    )
    return ongoing.groupBy("firm_key").agg(
        F.expr("count(*) AS ongoing"),
        F.expr("count_if(NOT is_open) AS stale"),
        F.expr("count_if(is_open) AS still_open"),
        F.expr("count_if(is_open AND is_class_i = 1) AS open_class_i"),
        F.expr("count_if(is_open AND age > 365) AS open_over_year"),
        F.expr("max(age) FILTER (WHERE is_open) AS oldest_open_days"),
    )


def compute_open_backlog(recalls: DataFrame) -> DataFrame:
    """Count opened, closed and still-open recalls per hazard and month.

    The output covers every month from the earliest initiation to the latest. Each recall emits +1
    when it opens and -1 when it closes, so the backlog is a running sum over a small monthly
    table, regardless of how long recalls stay open.
    """
    deltas = recalls.filter(_HAS_VALID_SPAN).selectExpr(
        "hazard_tag",
        "is_class_i",
        "stack(2, initiated_on, 1, terminated_on, -1) AS (day, step)",
    )
    monthly_counts = (
        deltas.filter("day IS NOT NULL")
        .groupBy("hazard_tag", F.trunc("day", "month").alias("period"))
        .agg(
            F.expr("count_if(step > 0) AS opened"),
            F.expr("count_if(step < 0) AS closed"),
            F.expr("sum(step * is_class_i) AS class_i_change"),
        )
    )
    date_spine = (
        monthly_counts.filter("opened > 0")
        .selectExpr(
            "hazard_tag", "min(period) OVER () AS first", "max(period) OVER () AS last"
        )
        .distinct()
        .selectExpr(
            "hazard_tag", "explode(sequence(first, last, INTERVAL 1 MONTH)) AS period"
        )
    )
    cumulative_window = Window.partitionBy("hazard_tag").orderBy("period")
    return (
        date_spine.join(monthly_counts, ["hazard_tag", "period"], "left")
        .fillna(0)
        .withColumns(
            {
                "open_at_end": F.sum(F.expr("opened - closed")).over(cumulative_window),
                "class_i_open": F.sum("class_i_change").over(cumulative_window),
            }
        )
        .drop("class_i_change")
    )


def estimate_termination_survival(recalls: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of recalls still open, by class and days open.

    Recalls not terminated by ``as_of_date`` are right-censored at that date.
    """
    durations = (
        recalls.withColumn("audit_day", as_of_date)
        .filter(
            f"class_rank IS NOT NULL AND initiated_on <= audit_day AND {_HAS_VALID_SPAN}"
        )
        .groupBy(
            "class_rank",
            F.expr("datediff(least(terminated_on, audit_day), initiated_on)").alias(
                "days_open"
            ),
        )
        .agg(
            F.expr("count(*) AS leaving"),
            F.expr("count_if(terminated_on <= audit_day) AS ended"),
        )
    )
    class_window = Window.partitionBy("class_rank")
    at_risk = F.sum("leaving").over(class_window.orderBy(F.desc("days_open")))
    conditional_survival = F.expr("1 - ended / at_risk")
    return (
        durations.withColumn("at_risk", at_risk)
        .filter("ended > 0")
        .select(
            "class_rank",
            "days_open",
            "at_risk",
            "ended",
            F.product(conditional_survival)
            .over(class_window.orderBy("days_open"))
            .alias("share_open"),
        )
    )
