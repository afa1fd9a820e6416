"""Exact percentiles of rates, computed without collecting the rates in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, floor, lit, when

from tillwatch.operators.joins import null_safe_join

NUM_BINS = 4096


def compute_rate_percentiles(
    df: DataFrame,
    rate_col: str,
    percentiles: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated percentiles of a column of rates between 0 and 1.

    Spark's ``percentile`` merges all distinct values of a group in one task. Here a fixed-size
    histogram locates the one or two bins that contain each percentile, and only the distinct
    rates in those bins are sorted.

    Args:
        df: Input DataFrame. Rows with a null rate are ignored.
        rate_col: Name of the rate column.
        percentiles: Mapping of output column name to percentile, as a fraction.
        by: Columns to group by. If empty, the result is always one row, null if there are no rates.
        weight: Name of a frequency weight column, giving the number of observations per row.
    """
    counts = (
        df.filter(col(rate_col).isNotNull())
        .groupBy(*by, col(rate_col).alias("rate"))
        .agg(F.sum(weight or lit(1)).alias("copies"))
        .withColumn("bin", floor(col("rate") * NUM_BINS))
    )
    target_bins = _find_target_bins(
        counts, sorted({float(q) for q in percentiles.values()}), by
    )
    bin_window = Window.partitionBy(*by, "fraction", "bin").orderBy("rate")
    ranked = null_safe_join(counts, target_bins, [*by, "bin"]).withColumn(
        "rates_so_far", col("rates_before") + F.sum("copies").over(bin_window)
    )
    return ranked.groupBy(*by).agg(
        *(_interpolate(q).alias(name) for name, q in percentiles.items())
    )


def _find_target_bins(
    counts: DataFrame, fractions: list[float], by: Sequence[str]
) -> DataFrame:
    """Find the zero-based target ``position`` and its bounding bins, per group and fraction."""
    histogram_window = Window.partitionBy(*by, "fraction")
    bin_size = col("size")
    bin_offset = col("rates_before")
    position = col("position")
    return (
        counts.groupBy(*by, "bin")
        .agg(F.sum("copies").alias("size"))
        .withColumn("fraction", explode(lit(fractions)))
        .withColumn(
            "rates_before",
            F.sum(bin_size).over(histogram_window.orderBy("bin")) - bin_size,
        )
        .withColumn(
            "position", col("fraction") * (F.sum(bin_size).over(histogram_window) - 1)
        )
        .filter(
            (bin_offset <= ceil(position)) & (floor(position) < bin_offset + bin_size)
        )
    )


def _interpolate(fraction: float) -> Column:
    """Return an aggregate that interpolates a percentile between the rates around its position."""
    position = when(col("fraction") == fraction, col("position"))
    lower = F.min(when(col("rates_so_far") > floor(position), col("rate")))
    upper = F.min(when(col("rates_so_far") > ceil(position), col("rate")))
    return lower + (upper - lower) * F.max(position - floor(position))
