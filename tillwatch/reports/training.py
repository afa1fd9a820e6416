"""Reports on training needs: individual signals, combined flags, prioritisation and validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.operators import (
    backtest,
    coaching,
    corrections,
    priorities,
    scorecards,
    signals,
    variants,
)
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    CASHIER_CATEGORY_KEYS,
    get_latest_date,
    aggregate_sales,
)
from tillwatch.plans.exports import export_model
from tillwatch.plans.refresh import signal_stage
from tillwatch.sources.landing import LandingReader
from tillwatch.storage.scratch import make_scratch_folder
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def training_flags(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return all four signals for every cashier, and export them as CSV."""
    flags = _flags(LandingReader(spark, data_dir), thresholds)
    return export_model(
        flags, "training_flags", output_dir or make_scratch_folder(spark)
    )


def training_flag_summary(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the cashiers flagged by each signal, and register the signal models as views."""
    return signal_stage(LandingReader(spark, data_dir), thresholds)


def user_check_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cashier's transaction count and share of sales with an ID check."""
    return signals.compute_check_rate_stats(
        aggregate_sales(LandingReader(spark, data_dir).transactions(), *CASHIER_KEYS)
    )


def check_rate_bounds(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the estate-wide low and high check-rate cutoffs as clamped exact percentiles."""
    return signals.compute_check_rate_bounds(
        user_check_rate_stats(spark, data_dir), thresholds
    )


def user_check_rate_flags(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag cashiers whose check rate is unusually low or high for the estate (signal 1)."""
    return signals.add_check_rate_flags(
        user_check_rate_stats(spark, data_dir), thresholds
    )


def user_pass_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cashier's completed check count and the share that customers passed."""
    return signals.compute_pass_rate_stats(
        aggregate_sales(LandingReader(spark, data_dir).transactions(), *CASHIER_KEYS)
    )


def user_pass_rate_flags(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag cashiers whose pass rate suggests that they log checks incorrectly (signal 2)."""
    return signals.add_pass_rate_flags(
        user_pass_rate_stats(spark, data_dir), thresholds
    )


def latest_trading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sale date, which the signals use as their as-of date."""
    return (
        aggregate_sales(LandingReader(spark, data_dir).transactions())
        .select("last_date")
        .toDF("today")
    )


def recent_test_purchase_fails(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    as_of: date | str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return recently failed audits with their age (signal 3), and export them as CSV.

    Ages are relative to the latest sale date, or to ``as_of`` if given, which avoids reading the sales.
    """
    landing = LandingReader(spark, data_dir)
    as_of_date = (
        lit(date.fromisoformat(str(as_of)))
        if as_of
        else get_latest_date(landing.transactions())
    )
    failed_audits = signals.get_recent_audit_fails(
        landing.audits(), as_of_date, thresholds
    )
    return export_model(
        failed_audits,
        "recent_test_purchase_fails",
        output_dir or make_scratch_folder(spark),
    )


def recent_fails(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one list per user of the categories in which they recently failed an audit."""
    landing = LandingReader(spark, data_dir)
    as_of_date = get_latest_date(landing.transactions())
    return signals.collect_recent_fails(
        signals.count_audit_fails(landing.audits()), as_of_date, thresholds
    )


def user_category_check_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cashier's check rate per category, alongside their overall rate."""
    return signals.compute_category_stats(
        aggregate_sales(
            LandingReader(spark, data_dir).transactions(), *CASHIER_CATEGORY_KEYS
        )
    )


def user_category_check_rate_flags(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag categories that a cashier never checks, or checks far less or more than usual (signal 4)."""
    return signals.add_category_flags(
        user_category_check_rate_stats(spark, data_dir), thresholds
    )


def category_issues(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one list per user of the categories they under-check."""
    return signals.collect_category_issues(
        user_category_check_rate_flags(spark, data_dir, thresholds)
    )


def category_issue_pairs(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find category pairs under-checked by the same cashiers, so that one course can cover both."""
    flags = user_category_check_rate_flags(spark, data_dir, thresholds)
    return priorities.find_category_issue_pairs(flags)


def shop_training_needs(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each shop's audit scorecard with the number of its cashiers flagged by each signal."""
    landing = LandingReader(spark, data_dir)
    scorecard = scorecards.shop_performance(landing.audits(), landing.shops())
    return priorities.compute_shop_training_needs(
        scorecard, _flags(landing, thresholds)
    )


def training_priority_list(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    per_shop: int = 5,
) -> DataFrame:
    """List each shop's highest-priority cashiers for manager follow-up."""
    return priorities.build_priority_list(
        _flags(LandingReader(spark, data_dir), thresholds), per_shop
    )


def amendment_flag_changes(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the flags that change after transaction amendments are applied."""
    landing = LandingReader(spark, data_dir)
    return corrections.amendment_flag_changes(
        landing.transactions(), landing.audits(), landing.amendments(), thresholds
    )


def pass_rate_blind_spot(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute signal 2 with a separate label for cashiers with too few checks to be flagged high."""
    return variants.flag_pass_rate_blind_spots(
        user_pass_rate_stats(spark, data_dir), thresholds
    )


def peer_group_check_rate_flags(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute signal 1 per shop region and format, alongside the estate-wide flag."""
    stats = user_check_rate_stats(spark, data_dir)
    return variants.compute_peer_group_flags(
        stats, LandingReader(spark, data_dir).shops(), thresholds
    )


def monthly_check_rate_flags(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute signal 1 per month, so that past behaviour does not mask recent changes."""
    return variants.monthly_flags(
        LandingReader(spark, data_dir).transactions(), thresholds
    )


def persistent_low_checkers(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_months: int = 3,
) -> DataFrame:
    """Find cashiers with a very low check rate for at least ``min_months`` consecutive months."""
    monthly_flags = monthly_check_rate_flags(spark, data_dir, thresholds)
    return variants.find_persistent_low_checkers(monthly_flags, min_months)


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the cashiers that signal 1 would flag under alternative minimum volumes and percentiles."""
    return variants.compute_threshold_sensitivity(
        user_check_rate_stats(spark, data_dir), thresholds
    )


def signal_backtest(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    holdout_days: int = 90,
) -> DataFrame:
    """Backtest the signals by comparing later audit failure rates of flagged and unflagged cashiers."""
    landing = LandingReader(spark, data_dir)
    outcomes = backtest.aggregate_outcomes_by_signals(
        landing.transactions(), landing.audits(), thresholds, holdout_days
    )
    return backtest.compute_fail_rate_by_signal(outcomes)


def training_case_log(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Track each case from the monthly review that opens it until it clears, with or without training."""
    landing = LandingReader(spark, data_dir)
    feeds = landing.transactions(), landing.audits(), landing.sessions()
    return coaching.build_case_log(*feeds, thresholds)


def training_effect(
    spark: SparkSession, data_dir: str, window_days: int = 90
) -> DataFrame:
    """Compare check rates and audit results before and after each session against untrained peers."""
    landing = LandingReader(spark, data_dir)
    feeds = landing.transactions(), landing.audits(), landing.sessions()
    return coaching.training_effect(*feeds, window_days)


def _flags(landing: LandingReader, thresholds: Thresholds) -> DataFrame:
    return signals.training_flags(landing.transactions(), landing.audits(), thresholds)
