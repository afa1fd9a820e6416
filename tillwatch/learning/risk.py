"""Predict the probability that a cashier fails an audit from their ID check history.

The features are three check rates as of the day before the audit: overall, in the audited
category, and recent. The category and recent rates are smoothed towards the cashier's overall
rate, which is smoothed towards a prior, so even a cashier with no sales can be scored.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit, sqrt, unix_date

from tillwatch.operators.backtest import get_holdout_cutoff
from tillwatch.operators.follow_up import build_daily_timeline
from tillwatch.operators.grids import build_parameter_grid
from tillwatch.operators.joins import salted_join
from tillwatch.operators.tallies import CASHIER_KEYS, get_latest_date, all_not_null
from tillwatch.storage.scratch import materialise

FEATURES = ("overall_habit", "category_habit", "recent_habit")

PRIOR_CHECK_RATE = 0.2
RECENT_DAYS = 90

# Smoothing pseudo-counts, in sales: the prior's weight in the overall rate, and the overall rate's
# weight in the category and recent rates.
PRIOR_RATE_WEIGHT = 2
OVERALL_RATE_WEIGHT = 10

# L2 penalty on the summed log-likelihood. It stabilises small samples and barely affects large ones.
PENALTY = 50.0


def with_check_rate_features(visits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``FEATURES`` for each row's cashier, category and ``day``, using earlier days only."""
    category_key = {"goods": coalesce("category", lit(""))}
    visits = visits.withColumns(category_key)
    timeline = build_daily_timeline(
        transactions.withColumns(category_key), visits, "goods"
    )

    def cumulative_counts(days_before: int, *partition_cols: str) -> list[Column]:
        date_window = Window.partitionBy(*CASHIER_KEYS, *partition_cols).orderBy(
            unix_date("day")
        )
        history = date_window.rangeBetween(Window.unboundedPreceding, -days_before)
        return [
            coalesce(F.sum(name).over(history), lit(0)) for name in ("checks", "known")
        ]

    total_counts = cumulative_counts(1)
    older_counts = cumulative_counts(RECENT_DAYS + 1)
    recent_counts = [
        total - older for total, older in zip(total_counts, older_counts, strict=True)
    ]
    overall_rate = _smoothed_rate(
        *total_counts, lit(PRIOR_CHECK_RATE), PRIOR_RATE_WEIGHT
    )
    rates = (
        overall_rate,
        _smoothed_rate(
            *cumulative_counts(1, "goods"), overall_rate, OVERALL_RATE_WEIGHT
        ),
        _smoothed_rate(*recent_counts, overall_rate, OVERALL_RATE_WEIGHT),
    )
    # Apply a square-root transform because risk rises fastest as a rate approaches zero.
    features = [
        sqrt(rate).alias(name) for name, rate in zip(FEATURES, rates, strict=True)
    ]
    join_keys = [*CASHIER_KEYS, "goods", "day"]
    features_df = timeline.select(*join_keys, "marked", *features).filter("marked")
    return salted_join(visits, features_df, join_keys, "inner").drop("goods", "marked")


def labelled_audits(transactions: DataFrame, audits: DataFrame) -> DataFrame:
    """Return audits that have a cashier, date and outcome, with ``failed`` and ``FEATURES`` added."""
    valid_audits = audits.filter(
        all_not_null(*CASHIER_KEYS, "test_purchase_date", "test_purchase_pass")
    ).select(
        "test_purchase_id",
        *CASHIER_KEYS,
        col("test_purchase_date").alias("day"),
        "category",
        (~col("test_purchase_pass")).alias("failed"),
    )
    return materialise(with_check_rate_features(valid_audits, transactions))


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the output of ``labelled_audits``.

    One synthetic pass and one synthetic fail at the prior check rate are added (Laplace smoothing),
    so the model is well defined even before both classes have been observed.
    """
    prior_features = {name: [PRIOR_CHECK_RATE**0.5] for name in FEATURES}
    synthetic_df = build_parameter_grid(
        examples.sparkSession, failed=[False, True], **prior_features
    )
    train_df = examples.select(*synthetic_df.columns).unionByName(synthetic_df)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=PENALTY / train_df.count()),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", col("failed").cast("double"))
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score ``df``, replacing its ``FEATURES`` columns with ``fail_probability``."""
    probability = vector_to_array(col("probability"))[1].alias("fail_probability")
    return model.transform(df).select(*df.drop(*FEATURES).columns, probability)


def score_latest_audits(
    transactions: DataFrame, audits: DataFrame, holdout_days: int = 90
) -> tuple[PipelineModel, DataFrame]:
    """Train on audits up to ``holdout_days`` before the latest sale and score the holdout set."""
    examples = labelled_audits(transactions, audits)
    is_training = col("day") <= get_holdout_cutoff(transactions, holdout_days)
    model = fit(examples.filter(is_training))
    scores = predict(model, examples.filter(~is_training)).select(
        "test_purchase_id",
        *CASHIER_KEYS,
        col("day").alias("test_purchase_date"),
        "category",
        "failed",
        "fail_probability",
    )
    return model, scores


def score_sellers(
    model: PipelineModel, sellers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Predict ``fail_probability`` per cashier and category for the day after the latest sale."""
    next_day_df = materialise(
        sellers.withColumn("day", date_add(get_latest_date(transactions), 1))
    )
    return predict(model, with_check_rate_features(next_day_df, transactions)).drop(
        "day"
    )


def _smoothed_rate(
    checks: Column, known_count: Column, prior_rate: Column, weight: int
) -> Column:
    return (checks + weight * prior_rate) / (known_count + weight)
