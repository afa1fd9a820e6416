"""Sequence analysis of a cashier's sales: shifts, and runs without an ID check.

Sorting all of a cashier's sales in one window would send a shared login to a single task. Each
timeline is therefore split into time buckets that are aggregated in parallel, and only the
aggregates are sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    max_by,
    row_number,
    trunc,
    try_divide,
    when,
)

from tillwatch.functions import clock
from tillwatch.operators.tallies import CASHIER_KEYS, all_not_null, filter_not_null


def sessionize_shifts(transactions: DataFrame, gap_hours: float = 3) -> DataFrame:
    """Sessionize sales into shifts with check rates, splitting on gaps of over ``gap_hours``."""
    event_time = col("transaction_datetime")
    gap_seconds = round(gap_hours * clock.SECONDS_PER_HOUR)
    # A bucket is only as wide as the gap, so all of its sales belong to the same shift.
    buckets = (
        filter_not_null(
            transactions.filter(all_not_null(*CASHIER_KEYS)), "transaction_datetime"
        )
        .groupBy(
            *CASHIER_KEYS,
            clock.time_bucket(event_time, max(gap_seconds, 1)).alias("slot")
        )
        .agg(
            F.min(event_time).alias("first_sale"),
            F.max(event_time).alias("last_sale"),
            count("*").alias("transactions"),
            count("id_check_complete").alias("known"),
            count_if("id_check_complete").alias("checks"),
        )
    )
    cashier_window = Window.partitionBy(*CASHIER_KEYS).orderBy("slot")
    idle_time = col("first_sale") - lag("last_sale").over(cashier_window)
    return (
        buckets.withColumn(
            "after_break", idle_time > clock.seconds_interval(gap_seconds)
        )
        .withColumn("shift", count_if("after_break").over(cashier_window))
        .groupBy(*CASHIER_KEYS, "shift")
        .agg(
            F.min("first_sale").alias("shift_start"),
            F.max("last_sale").alias("shift_end"),
            F.sum("transactions").alias("transactions"),
            F.sum("checks").alias("checks"),
            try_divide(F.sum("checks"), F.sum("known")).alias("check_rate"),
        )
        .drop("shift")
    )


def find_longest_unchecked_runs(transactions: DataFrame) -> DataFrame:
    """Find each cashier's longest run of sales without an ID check. Ties go to the earliest run."""
    opened_at = col("opened_at")
    longest_first = (desc("run_length"), asc("run_start"))

    # Only a month's first and last segments can merge with another month's. Of the segments
    # between them, only the longest is a candidate.
    month_window = Window.partitionBy(*CASHIER_KEYS, "month")
    is_boundary = opened_at.isNull() | (
        opened_at == F.max(opened_at).over(month_window)
    )
    candidates = (
        _build_monthly_segments(transactions)
        .withColumn(
            "contends",
            is_boundary
            | (row_number().over(month_window.orderBy(*longest_first)) == 1),
        )
        .filter("contends")
    )

    cashier_window = Window.partitionBy(*CASHIER_KEYS)
    runs = (
        candidates.withColumn(
            "run", F.max(opened_at).over(cashier_window.orderBy("month", opened_at))
        )
        .groupBy(*CASHIER_KEYS, "run")
        .agg(
            F.sum("run_length").alias("run_length"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
        )
    )
    return (
        runs.withColumn(
            "still_open", col("run").eqNullSafe(F.max("run").over(cashier_window))
        )
        .withColumn("place", row_number().over(cashier_window.orderBy(*longest_first)))
        .filter((col("place") == 1) & (col("run_length") > 0))
        .drop("run", "place")
    )


def count_unchecked_runs(transactions: DataFrame) -> DataFrame:
    """Count each cashier's sales, ID checks and ``runs`` of consecutive unchecked sales."""
    is_run = col("run_length") > 0
    opened_at = col("opened_at")
    monthly_counts = (
        _build_monthly_segments(transactions)
        .groupBy(*CASHIER_KEYS, "month")
        .agg(
            F.sum(col("checks") + col("run_length")).alias("transactions"),
            F.sum("checks").alias("checks"),
            count_if(is_run).alias("runs"),
            bool_or(opened_at.isNull()).alias("starts_in_run"),
            max_by(is_run, coalesce(opened_at, "run_start")).alias("ends_in_run"),
        )
    )
    cashier_window = Window.partitionBy(*CASHIER_KEYS).orderBy("month")
    carried_over = col("starts_in_run") & lag("ends_in_run").over(cashier_window)
    return (
        monthly_counts.withColumn("carried_over", carried_over)
        .groupBy(*CASHIER_KEYS)
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("checks").alias("checks"),
            (F.sum("runs") - count_if("carried_over")).alias("runs"),
        )
    )


def _build_monthly_segments(transactions: DataFrame) -> DataFrame:
    """Split each cashier's sales into segments at every ID check timestamp and month boundary.

    Checked sales sort first at equal timestamps. Sales with a null timestamp or flag are ignored.

    Columns:
        opened_at: Timestamp of the checks that start the segment; null if a new month starts it.
        checks: Number of checks at that timestamp.
        run_length: Number of unchecked sales in the segment.
        run_start, run_end: Times of the first and last unchecked sale; null if there are none.
    """
    event_time = col("transaction_datetime")
    checked = col("id_check_complete")
    per_timestamp = (
        filter_not_null(transactions, "transaction_datetime")
        .filter(all_not_null(*CASHIER_KEYS, "id_check_complete"))
        .groupBy(*CASHIER_KEYS, event_time)
        .agg(count_if(checked).alias("checks"), count_if(~checked).alias("unchecked"))
        .withColumn("month", trunc(event_time.cast("date"), "month"))
    )
    month_window = Window.partitionBy(*CASHIER_KEYS, "month").orderBy(event_time)
    latest_check = F.max(when(col("checks") > 0, event_time)).over(month_window)
    unchecked_at = when(col("unchecked") > 0, event_time)
    return (
        per_timestamp.withColumn("opened_at", latest_check)
        .groupBy(*CASHIER_KEYS, "month", "opened_at")
        .agg(
            F.sum("checks").alias("checks"),
            F.sum("unchecked").alias("run_length"),
            F.min(unchecked_at).alias("run_start"),
            F.max(unchecked_at).alias("run_end"),
        )
    )
