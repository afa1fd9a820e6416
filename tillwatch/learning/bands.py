"""Estimate the normal range of check rates in each category by iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, when

from tillwatch.operators.tallies import all_not_null
from tillwatch.storage.scratch import materialise

# Prevents floating-point error from excluding a rate that lies exactly on a limit.
TOLERANCE = 1e-6


def trimmed_bands(
    category_stats: DataFrame, deviations: float = 2.5, min_transactions: int = 15
) -> DataFrame:
    """Return each category's trimmed mean rate plus and minus ``deviations`` standard deviations.

    Each iteration drops rates outside the current band, until no outliers remain. The retained
    rates always form an interval, so the rates are materialised once and only one row per
    category is carried between iterations.
    """
    if deviations < 1:
        raise ValueError(
            "deviations must be at least 1, or a pass could remove every rate"
        )
    has_min_volume = col("category_transactions") >= min_transactions
    rates = materialise(
        category_stats.filter(
            all_not_null("category", "category_check_rate") & has_min_volume
        )
        .groupBy("category", col("category_check_rate").alias("rate"))
        .count()
    )
    bands = _compute_category_stats(
        rates.withColumn("rounds", lit(0)), remains=lit(True)
    )
    half_width = deviations * col("deviation")

    def is_within_band(rate_col: str) -> Column:
        return F.abs(col(rate_col) - col("mean_rate")) <= half_width + TOLERANCE

    has_outliers = ~(is_within_band("lowest") & is_within_band("highest"))
    is_inlier = col("rate").between(col("lowest"), col("highest")) & is_within_band(
        "rate"
    )
    while not bands.filter(has_outliers).isEmpty():
        current_bands = bands.withColumn(
            "rounds", col("rounds") + has_outliers.cast("int")
        )
        bands = _compute_category_stats(
            rates.join(current_bands, "category"), is_inlier
        )
    return bands.select(
        "category",
        "cashiers",
        "kept",
        "rounds",
        "mean_rate",
        (col("mean_rate") - half_width).alias("low_limit"),
        (col("mean_rate") + half_width).alias("high_limit"),
    )


def _compute_category_stats(rates: DataFrame, remains: Column) -> DataFrame:
    """Materialise per-category count, min, max, mean and stddev of rates matching ``remains``."""
    rate = when(remains, col("rate"))
    frequency = when(remains, col("count"))
    mean, mean_square = (
        F.sum(frequency * value) / F.sum(frequency) for value in (rate, rate * rate)
    )
    stddev = sqrt(greatest(mean_square - mean * mean, lit(0.0)))
    return materialise(
        rates.groupBy("category", "rounds").agg(
            F.sum("count").alias("cashiers"),
            F.sum(frequency).alias("kept"),
            F.min(rate).alias("lowest"),
            F.max(rate).alias("highest"),
            mean.alias("mean_rate"),
            when(F.min(rate) < F.max(rate), stddev).otherwise(0.0).alias("deviation"),
        )
    )
