"""Reports on cashier activity and ID checks: weekly patterns, trends, shifts and cross-shop work."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import (
    priorities,
    sequences,
    signals,
    sketches,
    staffing,
    trends,
)
from tillwatch.operators.tallies import CASHIER_KEYS, aggregate_sales
from tillwatch.sources.landing import LandingReader
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def check_rate_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's restricted sales volume and ID check rate by time of week."""
    return trends.build_check_rate_heatmap(
        LandingReader(spark, data_dir).transactions()
    )


def weekly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly volume, check rate and audit results per category year over year."""
    landing = LandingReader(spark, data_dir)
    return trends.compute_weekly_category_trend(
        landing.transactions(), landing.audits()
    )


def rolling_check_rate(
    spark: SparkSession, data_dir: str, window_days: int = 28
) -> DataFrame:
    """Compute each cashier's rolling and cumulative check rates for every day worked."""
    return trends.compute_rolling_check_rate(
        LandingReader(spark, data_dir).transactions(), window_days
    )


def check_rate_change_points(
    spark: SparkSession, data_dir: str, min_segment_size: int = 30
) -> DataFrame:
    """Find the date of the largest change in each cashier's check rate."""
    return trends.detect_change_points(
        LandingReader(spark, data_dir).transactions(), min_segment_size
    )


def check_rate_by_experience(
    spark: SparkSession, data_dir: str, days_per_bucket: int = 5
) -> DataFrame:
    """Compute check rates by number of days worked, to help schedule refresher training."""
    return trends.compute_check_rate_by_experience(
        LandingReader(spark, data_dir).transactions(), days_per_bucket
    )


def refusal_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shops and categories where customers fail ID checks unusually often."""
    return priorities.find_refusal_hotspots(
        LandingReader(spark, data_dir).transactions()
    )


def cashier_shifts(
    spark: SparkSession, data_dir: str, gap_hours: float = 3.0
) -> DataFrame:
    """Sessionize sales into cashier shifts to identify entire shifts with no ID check."""
    return sequences.sessionize_shifts(
        LandingReader(spark, data_dir).transactions(), gap_hours
    )


def longest_unchecked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cashier's longest run of sales without an ID check, which an average would hide."""
    return sequences.find_longest_unchecked_runs(
        LandingReader(spark, data_dir).transactions()
    )


def multi_shop_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who work in multiple shops and therefore appear more than once in the flags."""
    return staffing.find_multi_shop_users(LandingReader(spark, data_dir).transactions())


def concurrent_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins used in multiple shops in the same hour, whose flags can't be attributed to one person."""
    return staffing.concurrent_logins(LandingReader(spark, data_dir).transactions())


def shared_staff_shop_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shops connected by shared staff so that they can be retrained together."""
    return staffing.group_shops_by_shared_staff(
        LandingReader(spark, data_dir).transactions()
    )


def approx_check_rate_bounds(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Estimate the estate-wide check-rate cutoffs using approximate percentiles."""
    stats = signals.compute_check_rate_stats(
        aggregate_sales(LandingReader(spark, data_dir).transactions(), *CASHIER_KEYS)
    )
    return sketches.estimate_check_rate_bounds(stats, thresholds)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users selling each category, per month and overall, to size training courses."""
    return sketches.active_users(LandingReader(spark, data_dir).transactions())


def approx_unchecked_hotspots(
    spark: SparkSession, data_dir: str, min_share: float = 0.0005
) -> DataFrame:
    """Estimate which cashiers (such as shared logins) and categories have the most unchecked sales."""
    return sketches.find_unchecked_hotspots(
        LandingReader(spark, data_dir).transactions(), min_share
    )
