"""Reports on audit results by shop, audit follow-up and audit targeting."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import follow_up, scorecards, targeting
from tillwatch.plans.exports import export_model
from tillwatch.sources.landing import LandingReader
from tillwatch.storage.scratch import make_scratch_folder
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def shop_overall_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each shop's details, audit count and pass rate, and export them as CSV."""
    landing = LandingReader(spark, data_dir)
    scorecard = scorecards.shop_performance(landing.audits(), landing.shops())
    return export_model(
        scorecard, "shop_overall_performance", output_dir or make_scratch_folder(spark)
    )


def test_purchases_processed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return audits with their weekday and time-of-day band, and export them as CSV."""
    audits = scorecards.with_time_labels(LandingReader(spark, data_dir).audits())
    return export_model(
        audits, "test_purchases_processed", output_dir or make_scratch_folder(spark)
    )


def pass_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audit pass rate per shop and category."""
    return scorecards.pass_rate_by(
        LandingReader(spark, data_dir).audits(), "store_number", "category"
    )


def pass_rate_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audit pass rate per shop and weekday."""
    audits = LandingReader(spark, data_dir).audits()
    return scorecards.pass_rate_by(
        audits, "store_number", "day_of_week_num", "day_of_week"
    )


def pass_rate_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audit pass rate per shop and time-of-day band."""
    audits = LandingReader(spark, data_dir).audits()
    return scorecards.pass_rate_by(audits, "store_number", "time_of_day_band")


def audit_pass_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of audit pass rates over region, format, category, weekday and time band."""
    landing = LandingReader(spark, data_dir)
    return scorecards.pass_rate_cube(landing.audits(), landing.shops())


def shop_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shops by pass rate within their region and estate-wide, with confidence intervals."""
    landing = LandingReader(spark, data_dir)
    return scorecards.league_table(landing.audits(), landing.shops())


def trade_weighted_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's audit pass rate weighted by its sales mix."""
    landing = LandingReader(spark, data_dir)
    return scorecards.trade_weighted_pass_rate(landing.transactions(), landing.audits())


def audit_coverage_gaps(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find active cashiers with no recent audit."""
    landing = LandingReader(spark, data_dir)
    return follow_up.find_coverage_gaps(
        landing.transactions(), landing.audits(), thresholds
    )


def retest_after_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each user was retested after a failed audit and whether they failed again."""
    return follow_up.find_retests(LandingReader(spark, data_dir).audits())


def audit_attribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the user named in each audit worked at that shop on that date."""
    landing = LandingReader(spark, data_dir)
    return follow_up.check_audit_attribution(landing.transactions(), landing.audits())


def audit_till_match(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 600
) -> DataFrame:
    """Match each audit to the nearest sale in time and compare the logged check with the audit result."""
    landing = LandingReader(spark, data_dir)
    return follow_up.match_audits_to_sales(
        landing.transactions(), landing.audits(), tolerance_seconds
    )


def check_rate_around_fails(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Compare a cashier's check rate before and after each failed audit to evaluate follow-up."""
    landing = LandingReader(spark, data_dir)
    return follow_up.compute_check_rate_around_fails(
        landing.transactions(), landing.audits(), window_days
    )


def even_audit_sample(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    per_stratum: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Draw a random sample of active cashiers to audit, stratified by shop and category."""
    landing = LandingReader(spark, data_dir)
    sellers = targeting.get_active_sellers(
        landing.transactions(), landing.shops(), thresholds
    )
    return targeting.draw_stratified_sample(sellers, per_stratum, seed)
