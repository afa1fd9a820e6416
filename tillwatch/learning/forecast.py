"""Forecast each shop's daily volume of age-restricted sales four weeks ahead.

A shop's weekday mean over the last eight weeks is noisy, so it is shrunk towards a pooled estimate:
the shop's share of the past year's sales times the estate's mean for that weekday. The shop's own
mean gains weight as its squared distance from the pooled estimate exceeds its sampling variance
(James-Stein shrinkage). The result is scaled by a seasonal factor from the same weeks last year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from tillwatch.operators.tallies import get_latest_date, all_not_null, sum_or_zero
from tillwatch.storage.scratch import materialise

HORIZON_WEEKS = 4
RECENT_WEEKS = 8
WEEKS_PER_YEAR = 52

# Additive smoothing for the seasonal ratio, so noise in a small estate is not read as seasonality.
SEASON_DAMPING = 1000


def volume_forecast(
    transactions: DataFrame, holdout_days: int = 7 * HORIZON_WEEKS
) -> DataFrame:
    """Return forecast and actual volumes from a cutoff ``holdout_days`` before the latest sale.

    The default backtests on the last four weeks. Pass 0 to forecast future dates.
    """
    daily_counts = materialise(
        transactions.groupBy("store_number", "transaction_date").count()
    )
    cutoff = date_sub(get_latest_date(daily_counts), holdout_days)
    history = daily_counts.filter(
        all_not_null("store_number") & (col("transaction_date") <= cutoff)
    ).select(
        "store_number",
        weekday("transaction_date").alias("weekday"),
        floor(datediff(cutoff, "transaction_date") / 7).alias("weeks_back"),
        "count",
    )
    actuals = daily_counts.toDF("store_number", "forecast_date", "actual_transactions")
    seasonal_factor = get(
        _seasonal_uplifts(history), floor((col("days_ahead") - 1) / 7).cast("int")
    )
    return (
        _weekday_levels(history)
        .withColumn("days_ahead", explode(sequence(lit(1), lit(7 * HORIZON_WEEKS))))
        .withColumn("forecast_date", date_add(cutoff, "days_ahead"))
        .filter(weekday("forecast_date") == col("weekday"))
        .join(actuals, ["store_number", "forecast_date"], "left")
        .select(
            "store_number",
            "forecast_date",
            coalesce("actual_transactions", lit(0)).alias("actual_transactions"),
            (col("level") * seasonal_factor).alias("forecast_transactions"),
        )
    )


def _weekday_levels(history: DataFrame) -> DataFrame:
    """Return the shrinkage estimate of daily volume (``level``) for every shop and weekday."""
    recent_count = when(col("weeks_back") < RECENT_WEEKS, col("count").cast("double"))
    past_year_count = when(col("weeks_back") < WEEKS_PER_YEAR, col("count"))
    weekday_stats = history.groupBy("store_number", "weekday").agg(
        (F.sum(recent_count) / RECENT_WEEKS).alias("own"),
        (F.sum(recent_count * recent_count) / RECENT_WEEKS).alias("own_square"),
    )
    shop_window = Window.partitionBy("store_number")
    weekday_window = Window.partitionBy("weekday")
    shop_mean = col("own")
    pooled_mean = col("pooled")
    volume_share = try_divide("year_volume", F.sum("year_volume").over(weekday_window))
    sampling_variance = F.sum(
        (col("own_square") - shop_mean * shop_mean) / (RECENT_WEEKS - 1)
    ).over(shop_window)
    squared_distance = F.sum((shop_mean - pooled_mean) ** 2).over(shop_window)
    weight = greatest(1 - try_divide(sampling_variance, squared_distance), lit(0.0))
    return (
        history.groupBy("store_number")
        .agg(sum_or_zero(past_year_count).alias("year_volume"))
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .join(weekday_stats, ["store_number", "weekday"], "left")
        .fillna(0.0, ["own", "own_square"])
        .withColumn(
            "pooled",
            coalesce(volume_share * F.sum(shop_mean).over(weekday_window), lit(0.0)),
        )
        .select(
            "store_number",
            "weekday",
            (weight * shop_mean + (1 - weight) * pooled_mean).alias("level"),
        )
    )


def _seasonal_uplifts(history: DataFrame) -> Column:
    """Return an array of seasonal factors per forecast week, all 1 if last year's data has gaps."""
    prior_year_offset = col("weeks_back") - WEEKS_PER_YEAR
    # Require one extra week of history, because the earliest week may be partial.
    is_required_week = prior_year_offset.between(-HORIZON_WEEKS, RECENT_WEEKS)
    has_full_history = count_distinct("weeks_back") == HORIZON_WEEKS + RECENT_WEEKS + 1

    def smoothed_weekly_volume(start: int, end: int) -> Column:
        sales = F.sum(when(prior_year_offset.between(start, end), col("count")))
        return sales / (end - start + 1) + SEASON_DAMPING

    uplifts = [
        when(
            has_full_history,
            smoothed_weekly_volume(-week, -week)
            / smoothed_weekly_volume(0, RECENT_WEEKS - 1),
        )
        for week in range(1, HORIZON_WEEKS + 1)
    ]
    return (
        history.filter(is_required_week)
        .agg(array(*(u.otherwise(1.0) for u in uplifts)))
        .scalar()
    )
