"""Transaction volumes and check rates over time.

Sales are aggregated by hour, day or week before any window function runs, so window partition
size is bounded by the number of time periods rather than by transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    hour,
    least,
    lit,
    row_number,
    trunc,
    try_divide,
    unix_date,
)

from tillwatch.functions import clock
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    audit_pass_rate,
    check_rate,
    all_not_null,
    aggregate_sales,
    aggregate_audits,
    sum_or_zero,
    filter_not_null,
)

DAYS_IN_52_WEEKS = 364


def build_check_rate_heatmap(transactions: DataFrame) -> DataFrame:
    """Compute volume, check rate and share of shop sales for each shop, weekday and hour."""
    timestamp = col("transaction_datetime")
    hourly_counts = aggregate_sales(
        filter_not_null(transactions, "transaction_datetime"),
        "store_number",
        clock.weekday_number(timestamp.cast("date")).alias("day_of_week_num"),
        hour(timestamp).cast("long").alias("hour_of_day"),
    )
    shop_volume = F.sum("transactions").over(Window.partitionBy("store_number"))
    return hourly_counts.select(
        "store_number",
        "day_of_week_num",
        "hour_of_day",
        "transactions",
        check_rate().alias("check_rate"),
        (col("transactions") / shop_volume).alias("share_of_shop"),
    )


def compute_weekly_category_trend(
    transactions: DataFrame, audits: DataFrame
) -> DataFrame:
    """Compute weekly sales and audit metrics per category, with sales from 52 weeks earlier."""
    sales_counts = aggregate_sales(
        _with_week_start(transactions, "transaction_date"), "week_start", "category"
    )
    audit_counts = aggregate_audits(
        _with_week_start(audits, "test_purchase_date"), "week_start", "category"
    )
    count_cols = ("transactions", "known", "checks", "test_purchases", "audit_passes")
    weekly_counts = (
        sales_counts.unionByName(audit_counts, allowMissingColumns=True)
        .groupBy("week_start", "category")
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
    )
    prior_year_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-DAYS_IN_52_WEEKS, -DAYS_IN_52_WEEKS)
    )
    prior_year_volume = coalesce(F.sum("transactions").over(prior_year_window), lit(0))
    return weekly_counts.select(
        "week_start",
        "category",
        "transactions",
        check_rate().alias("check_rate"),
        "test_purchases",
        audit_pass_rate().alias("audit_pass_rate"),
        prior_year_volume.alias("transactions_year_before"),
        _check_rate_over(prior_year_window).alias("check_rate_year_before"),
    )


def compute_rolling_check_rate(transactions: DataFrame, days: int = 28) -> DataFrame:
    """Compute check rates over the trailing ``days`` and to date, per cashier and day worked."""
    cumulative_window = Window.partitionBy(*CASHIER_KEYS).orderBy(
        unix_date("transaction_date")
    )
    trailing_window = cumulative_window.rangeBetween(1 - days, 0)
    return _aggregate_cashier_days(transactions).select(
        *CASHIER_KEYS,
        "transaction_date",
        col("transactions").alias("day_transactions"),
        F.sum("transactions").over(trailing_window).alias("trailing_transactions"),
        _check_rate_over(trailing_window).alias("trailing_check_rate"),
        _check_rate_over(cumulative_window).alias("check_rate_to_date"),
    )


def detect_change_points(
    transactions: DataFrame, min_segment_size: int = 30
) -> DataFrame:
    """Find each cashier's strongest check rate change point, with the rates before and after it.

    The change point is the date where the cumulative check count deviates most from that expected
    at a constant rate (CUSUM). Both segments must have at least ``min_segment_size`` sales with a
    known check status. Ties are broken by earliest date.
    """
    cashier_window = Window.partitionBy(*CASHIER_KEYS)
    preceding_window = cashier_window.orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    segment_counts = {}
    for name in ("known", "checks"):
        segment_counts[f"{name}_before"] = F.sum(name).over(preceding_window)
        segment_counts[f"{name}_after"] = F.sum(name).over(cashier_window) - F.sum(
            name
        ).over(preceding_window)

    # Products of a shared login's counts can overflow a long, and doubles would not preserve exact ties.
    decimal_counts = {name: col(name).cast("decimal(18, 0)") for name in segment_counts}
    change_score = F.abs(
        decimal_counts["checks_before"] * decimal_counts["known_after"]
        - decimal_counts["checks_after"] * decimal_counts["known_before"]
    )
    ranking_window = cashier_window.orderBy(change_score.desc(), "transaction_date")
    return (
        _aggregate_cashier_days(transactions)
        .filter(col("known") > 0)
        .withColumns(segment_counts)
        .filter(least("known_before", "known_after") >= min_segment_size)
        .withColumn("place", row_number().over(ranking_window))
        .filter(col("place") == 1)
        .select(
            *CASHIER_KEYS,
            col("transaction_date").alias("change_date"),
            col("known_before").alias("transactions_before"),
            col("known_after").alias("transactions_after"),
            try_divide("checks_before", "known_before").alias("check_rate_before"),
            try_divide("checks_after", "known_after").alias("check_rate_after"),
        )
    )


def compute_check_rate_by_experience(
    transactions: DataFrame, days_per_bucket: int = 5
) -> DataFrame:
    """Compute overall check and pass rates, bucketed by the days a user has worked at any shop.

    Counting days worked rather than days elapsed limits the effect of leave and misdated sales.
    """
    valid_sales = filter_not_null(
        transactions.filter(all_not_null("user_id")), "transaction_date"
    )
    prior_days_worked = (
        row_number().over(Window.partitionBy("user_id").orderBy("transaction_date")) - 1
    )
    return (
        aggregate_sales(valid_sales, "user_id", "transaction_date")
        .withColumn("days_into_step", prior_days_worked % days_per_bucket)
        .withColumn(
            "from_working_day",
            (prior_days_worked - col("days_into_step") + 1).cast("long"),
        )
        .groupBy("from_working_day")
        .agg(
            count_if(col("days_into_step") == 0).alias("users"),
            F.sum("transactions").alias("transactions"),
            try_divide(F.sum("checks"), F.sum("known")).alias("check_rate"),
            try_divide(F.sum("passes"), F.sum("outcomes")).alias("check_pass_rate"),
        )
    )


def _with_week_start(df: DataFrame, date_col: str) -> DataFrame:
    return filter_not_null(df, date_col).withColumn(
        "week_start", trunc(date_col, "week")
    )


def _aggregate_cashier_days(transactions: DataFrame) -> DataFrame:
    valid_sales = filter_not_null(
        transactions.filter(all_not_null(*CASHIER_KEYS)), "transaction_date"
    )
    return aggregate_sales(valid_sales, *CASHIER_KEYS, "transaction_date")


def _check_rate_over(window: WindowSpec) -> Column:
    return try_divide(F.sum("checks").over(window), F.sum("known").over(window))
