"""Per-class distributions of text metrics.

Exact statistics are computed from a histogram of distinct values, which stays small regardless of the review count:
sentiment has 20,001 possible values, and k distinct lengths require at least k * k / 2 characters of text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftertaste.plans.sizing import limit_partial_aggregates

GROUP = ["target", "measure"]
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def describe(df: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and linearly interpolated quartiles."""
    value, n = F.col("value"), F.col("n")
    mean = F.sum(value * n).over(Window.partitionBy(*GROUP)) / F.col("total")
    sum_of_squares = F.sum(n * (value - F.col("mean")) ** 2)
    return (
        _build_histogram(df, metric_cols)
        .withColumn("mean", mean)
        .groupBy(*GROUP)
        .agg(
            F.sum(n).alias("n_reviews"),
            F.max("mean").alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max(value).alias("max_value"),
        )
    )


def compute_box_plot_stats(df: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Return box plot statistics: quartiles, whiskers (the extreme values within the fences) and outlier counts."""
    value, n = F.col("value"), F.col("n")
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    lower_fence = F.round(F.col("q1") - fence_offset, 8)
    upper_fence = F.round(F.col("q3") + fence_offset, 8)
    inlier_value = F.when(value.between(lower_fence, upper_fence), value)
    return (
        _build_histogram(df, metric_cols)
        .groupBy(*GROUP)
        .agg(
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(value < lower_fence, n).otherwise(0)).alias("n_below"),
            F.sum(F.when(value > upper_fence, n).otherwise(0)).alias("n_above"),
        )
    )


def approximate_quartiles(
    df: DataFrame, metric_cols: Sequence[str], rank_error: float = 0.00025
) -> DataFrame:
    """Estimate quartiles 1 to 3 from a mergeable sketch, each with a relative rank error of at most `rank_error`."""
    estimates = F.percentile_approx(
        "value", list(QUARTILES.values()), int(1 / rank_error)
    ).alias("estimates")
    summary = (
        _values(limit_partial_aggregates(df), metric_cols)
        .groupBy(*GROUP)
        .agg(F.count("value").alias("n_reviews"), estimates)
    )
    exploded = summary.select(
        *GROUP, "n_reviews", F.posexplode("estimates").alias("at", "estimate")
    )
    return exploded.select(
        *GROUP, (F.col("at") + 1).alias("quartile"), "n_reviews", "estimate"
    )


def _values(df: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    structs = (
        F.struct(
            F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")
        )
        for name in metric_cols
    )
    return df.select("target", F.inline(F.array(*structs))).dropna(subset="value")


def _build_histogram(df: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct value, with its count `n` and the group's `total` and quartiles."""
    window = Window.partitionBy(*GROUP)
    counts = (
        _values(df, metric_cols).groupBy(*GROUP, "value").agg(F.count("*").alias("n"))
    )
    cumulative = counts.withColumns(
        {
            "through": F.sum("n").over(window.orderBy("value")),
            "total": F.sum("n").over(window),
        }
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("through") > position, F.col("value"))).over(window)

    def quantile(probability: float) -> Column:
        position = probability * (F.col("total") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return cumulative.withColumns(
        {name: quantile(probability) for name, probability in QUARTILES.items()}
    )
