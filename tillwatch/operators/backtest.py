"""Backtest the signals by comparing flags as of a cutoff date with later audit results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, greatest, try_divide

from tillwatch import labels
from tillwatch.operators.grids import build_parameter_grid
from tillwatch.operators.signals import training_flags
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    get_latest_date,
    all_not_null,
    sum_or_zero,
)
from tillwatch.storage.scratch import materialise
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

SIGNALS = (
    "very_low",
    "very_high",
    "low_pass",
    "high_pass",
    "recent_fail",
    "category_issue",
)
OUTCOME_COLUMNS = ("cashiers", "later_audits", "later_fails")


def get_holdout_cutoff(transactions: DataFrame, holdout_days: int) -> Column:
    """Return the last date before the holdout period.

    The latest transaction date is materialised so that it is not recomputed on each use.
    """
    max_date_df = materialise(
        transactions.agg(F.max("transaction_date").alias("today"))
    )
    return date_sub(get_latest_date(max_date_df, "today"), holdout_days)


def aggregate_outcomes_by_signals(
    transactions: DataFrame,
    audits: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    holdout_days: int = 90,
) -> DataFrame:
    """Aggregate ``OUTCOME_COLUMNS`` over the holdout period, by ``SIGNALS`` as of the cutoff.

    Grouping by six booleans produces at most 64 rows.
    """
    cutoff = get_holdout_cutoff(transactions, holdout_days)
    audit_date = col("test_purchase_date")
    passed = col("test_purchase_pass")
    flags = training_flags(
        transactions.filter(col("transaction_date") <= cutoff),
        audits.filter(audit_date <= cutoff),
        thresholds,
    )
    holdout_counts = (
        audits.filter(audit_date > cutoff)
        .groupBy(*CASHIER_KEYS)
        .agg(count(passed).alias("audits"), count_if(~passed).alias("fails"))
    )
    check_flag = col("check_rate_flag")
    pass_flag = col("pass_rate_flag")
    return (
        flags.filter(all_not_null(*CASHIER_KEYS))
        .join(holdout_counts, list(CASHIER_KEYS), "left")
        .groupBy(
            (check_flag == labels.VERY_LOW_CHECK_RATE).alias("very_low"),
            (check_flag == labels.VERY_HIGH_CHECK_RATE).alias("very_high"),
            (pass_flag == labels.LOW_PASS_RATE).alias("low_pass"),
            (pass_flag == labels.HIGH_PASS_RATE).alias("high_pass"),
            col("has_recent_test_purchase_fail").alias("recent_fail"),
            col("has_category_check_issue").alias("category_issue"),
        )
        .agg(
            count("*").alias("cashiers"),
            sum_or_zero("audits").alias("later_audits"),
            sum_or_zero("fails").alias("later_fails"),
        )
    )


def compute_fail_rate_by_signal(outcomes: DataFrame) -> DataFrame:
    """Compute holdout fail rates of flagged and unflagged cashiers, per signal and for ``any``."""
    signal_names = [*SIGNALS, "any"]
    counts = (
        outcomes.withColumn("any", greatest(*SIGNALS))
        .unpivot(list(OUTCOME_COLUMNS), signal_names, "signal", "flagged")
        .groupBy("signal", "flagged")
        .agg(*(F.sum(name).alias(name) for name in OUTCOME_COLUMNS))
    )
    return (
        build_parameter_grid(
            outcomes.sparkSession, signal=signal_names, flagged=[False, True]
        )
        .join(counts, ["signal", "flagged"], "left")
        .fillna(0)
        .withColumn("fail_rate", try_divide("later_fails", "later_audits"))
    )
