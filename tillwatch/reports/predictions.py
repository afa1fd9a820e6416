"""Model-based reports: risk scores, adjusted rates, segments, forecasts and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.learning import (
    anomalies,
    bands,
    forecast,
    mix_index,
    odds,
    risk,
    segments,
    shrinkage,
)
from tillwatch.operators import backtest, signals, targeting
from tillwatch.operators.tallies import CASHIER_CATEGORY_KEYS, aggregate_sales
from tillwatch.sources.landing import LandingReader
from tillwatch.storage.scratch import make_scratch_folder
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def audit_fail_risk(
    spark: SparkSession,
    data_dir: str,
    holdout_days: int = 90,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save an audit failure model, and score the latest audits as a holdout set.

    Load the model from ``<output_dir>/models/audit_fail_risk`` with ``PipelineModel.load``, and
    apply it to current cashiers with ``risk.score_sellers``.
    """
    landing = LandingReader(spark, data_dir)
    model, scores = risk.score_latest_audits(
        landing.transactions(), landing.audits(), holdout_days
    )
    model.write().overwrite().save(
        f"{output_dir or make_scratch_folder(spark)}/models/audit_fail_risk"
    )
    return scores


def audit_visit_plan(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    budget: int = 500,
) -> DataFrame:
    """Allocate ``budget`` audit visits to the riskiest cashiers, balanced across shops and categories."""
    landing = LandingReader(spark, data_dir)
    transactions = landing.transactions()
    audits = landing.audits()
    sellers = targeting.get_active_sellers(transactions, landing.shops(), thresholds)
    model = risk.fit(risk.labelled_audits(transactions, audits))
    risk_scores = risk.score_sellers(model, sellers, transactions)
    return targeting.build_visit_plan(risk_scores, budget)


def signal_odds_ratios(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    holdout_days: int = 90,
) -> DataFrame:
    """Estimate each signal's odds ratio for failing a later audit, controlling for the other signals."""
    landing = LandingReader(spark, data_dir)
    outcomes = backtest.aggregate_outcomes_by_signals(
        landing.transactions(), landing.audits(), thresholds, holdout_days
    )
    return odds.odds_ratios(outcomes)


def mix_adjusted_check_index(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate each cashier's propensity to check ID, adjusted for category mix and time of day."""
    return mix_index.mix_adjusted_check_index(
        LandingReader(spark, data_dir).transactions(), iterations
    )


def shrunk_check_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink check rates towards the estate-wide prior to give usable estimates at low volumes."""
    return shrinkage.shrunk_check_rates(LandingReader(spark, data_dir).transactions())


def trimmed_check_rate_bands(
    spark: SparkSession, data_dir: str, deviations: float = 2.5
) -> DataFrame:
    """Compute each category's normal check-rate band after iteratively removing outliers."""
    category_counts = aggregate_sales(
        LandingReader(spark, data_dir).transactions(), *CASHIER_CATEGORY_KEYS
    )
    return bands.trimmed_bands(
        signals.compute_category_stats(category_counts), deviations
    )


def cashier_behaviour_segments(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Cluster cashiers into four segments by ID-check behaviour, to tailor training to each."""
    return segments.behaviour_segments(
        LandingReader(spark, data_dir).transactions(), thresholds
    )


def shop_volume_forecast(
    spark: SparkSession, data_dir: str, holdout_days: int = 28
) -> DataFrame:
    """Forecast each shop's daily volume four weeks ahead, to schedule audits and refreshers before peaks."""
    return forecast.volume_forecast(
        LandingReader(spark, data_dir).transactions(), holdout_days
    )


def unusual_logging_scores(
    spark: SparkSession,
    data_dir: str,
    min_transactions: int = 30,
    anomaly_threshold: float = 3.5,
) -> DataFrame:
    """Score anomalies in the timing, category mix and sequence of each cashier's logged checks."""
    transactions = LandingReader(spark, data_dir).transactions()
    return anomalies.score_logging_anomalies(
        transactions, min_transactions, anomaly_threshold
    )
