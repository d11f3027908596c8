"""Forecast next year's monthly recall counts per hazard from trend and seasonality.

Outbreaks cause irregular spikes of many times the usual monthly count, so the model uses log counts
and medians to be robust to outliers. Seasonality and trend are each shrunk toward zero by the share
of variance attributable to noise: almost entirely for rare hazards, and barely for frequent ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Exponential decay factor: the weight of a year's level relative to the following year's.
_RECENCY_DECAY = 0.65

# Years get full weight starting with the first that reaches this share of the mart's peak annual
# recall count. Earlier weights scale with the square of the share, since sparse years and outlier
# dates that predate the source's coverage would otherwise be mistaken for steep growth.
_FULL_COVERAGE_THRESHOLD = 0.5

# Weights are scaled to integers up to this value because `percentile` takes them as frequencies.
_WEIGHT_SCALE = 10**6

# Added to counts before the log transform so that zero-count months are not outliers.
_LOG_OFFSET = 3

# For Gaussian noise, the variance of the median of n values is about this * MAD^2 / n, where MAD is
# the median absolute deviation.
_MEDIAN_VARIANCE_FACTOR = 3.45


def forecast_year(hazards_df: DataFrame, year: int) -> DataFrame:
    """Forecast ``year`` per hazard from all earlier years, with prior-year and actual counts."""
    monthly_df = _with_log_count_and_weight(
        _fill_missing_months(hazards_df, year), year
    )
    by_hazard = Window.partitionBy("hazard_tag")
    years_ahead = year - F.col("year")
    weight = F.col("weight") * F.pow(_RECENCY_DECAY, years_ahead)
    projected_level = F.col("level") + F.col("trend") * years_ahead
    next_level = F.sum(weight * projected_level).over(by_hazard) / F.sum(weight).over(
        by_hazard
    )
    forecast = F.greatest(F.exp(next_level + F.col("season")) - _LOG_OFFSET, F.lit(0.0))
    return (
        _with_trend(_with_level_and_seasonality(monthly_df))
        .select(
            "hazard_tag",
            F.expr("make_date(year, month, 1) AS period"),
            F.round(forecast, 3).alias("forecast_recalls"),
            F.lag("recalls", 12)
            .over(by_hazard.orderBy("year", "month"))
            .alias("last_year_recalls"),
            F.col("recalls").alias("actual_recalls"),
        )
        .filter(F.year("period") == year)
    )


def _with_log_count_and_weight(monthly_df: DataFrame, year: int) -> DataFrame:
    """Add each month's log count and weight, which are null and 0 from ``year`` onward."""
    is_past = F.col("year") < year
    annual_total = F.sum(F.when(is_past, F.col("recalls"))).over(
        Window.partitionBy("year")
    )
    by_hazard = Window.partitionBy("hazard_tag")
    coverage = F.max("total").over(by_hazard.orderBy("year")) / F.max("total").over(
        by_hazard
    )
    weight = F.ceil(
        _WEIGHT_SCALE * F.least(coverage / _FULL_COVERAGE_THRESHOLD, F.lit(1.0)) ** 2
    )
    return monthly_df.withColumn("total", annual_total).withColumns(
        {
            "size": F.when(is_past, F.ln(F.col("recalls") + _LOG_OFFSET)),
            "weight": F.when(is_past, weight).otherwise(0),
        }
    )


def _with_level_and_seasonality(monthly_df: DataFrame) -> DataFrame:
    """Decompose the log count ``size`` into an annual ``level`` and a monthly ``season`` effect."""
    by_hazard = Window.partitionBy("hazard_tag")
    by_year = Window.partitionBy("hazard_tag", "year")
    by_month = Window.partitionBy("hazard_tag", "month")
    residual_mad = _weighted_median("abs(size - level - season)").over(by_hazard)
    noise = _MEDIAN_VARIANCE_FACTOR * residual_mad**2 / F.col("years_seen")
    return (
        monthly_df.withColumn(
            "years_seen", F.sum("weight").over(by_month) / _WEIGHT_SCALE
        )
        .withColumn("level", F.median("size").over(by_year))
        .withColumn("season", _weighted_median("size - level").over(by_month))
        .withColumn("level", F.median(F.expr("size - season")).over(by_year))
        .withColumn(
            "season",
            _apply_shrinkage(
                F.col("season"), noise, F.var_pop("season").over(by_hazard)
            ),
        )
    )


def _with_trend(monthly_df: DataFrame) -> DataFrame:
    """Add ``trend``, the annual change in level, or 0 given two years of history or fewer."""
    by_hazard = Window.partitionBy("hazard_tag")

    def weighted_mean(expr: str) -> Column:
        return F.sum(F.expr(f"weight * {expr}")).over(by_hazard) / F.sum("weight").over(
            by_hazard
        )

    centred = {
        "x": F.col("year") - weighted_mean("year"),
        "y": F.col("level") - weighted_mean("level"),
    }
    slope = F.try_divide(weighted_mean("x * y"), weighted_mean("x * x"))
    r_squared = F.try_divide(slope * weighted_mean("x * y"), weighted_mean("y * y"))
    noise = F.try_divide(1 - r_squared, F.expr("greatest(years_seen - 2, 0)"))
    return monthly_df.withColumns(centred).withColumn(
        "trend", _apply_shrinkage(slope, noise, r_squared)
    )


def _weighted_median(expr: str) -> Column:
    return F.percentile(F.expr(expr), 0.5, F.col("weight"))


def _apply_shrinkage(effect: Column, noise: Column, variance: Column) -> Column:
    shrinkage_factor = F.greatest(1 - F.try_divide(noise, variance), F.lit(0.0))
    return F.coalesce(effect * shrinkage_factor, F.lit(0.0))


def _fill_missing_months(hazards_df: DataFrame, end_year: int) -> DataFrame:
    """Build a zero-filled monthly series from the mart's first year through ``end_year``.

    Only hazards with data before ``end_year`` are included.
    """
    history_df = hazards_df.filter(F.col("initiated_year") < end_year)
    first_year = history_df.agg(F.min("initiated_year")).scalar()
    calendar_df = (
        history_df.select("hazard_tag", first_year.alias("first_year"))
        .distinct()
        .withColumn("year", F.expr(f"explode(sequence(first_year, {end_year:d}))"))
        .withColumn("month", F.expr("explode(sequence(1, 12))"))
    )
    counts_df = hazards_df.selectExpr(
        "hazard_tag", "initiated_year AS year", "initiated_month AS month", "recalls"
    )
    return calendar_df.join(
        F.broadcast(counts_df), ["hazard_tag", "year", "month"], "left"
    ).fillna(0)
