"""Detect cashiers with anomalous ID check logging patterns, even when their check rate is normal.

A cashier who logs checks in a burst at closing time, in only one category, or on exactly every
fifth sale may trigger none of the four signals. Each measure here conditions on the cashier's
volume, hours and check count, and tests only whether the check pattern is consistent with chance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    cbrt,
    coalesce,
    col,
    count,
    element_at,
    greatest,
    lit,
    log,
    nullif,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.clock import time_of_day_band
from tillwatch.operators.joins import null_safe_join
from tillwatch.operators.sequences import count_unchecked_runs
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    all_not_null,
    roll_up,
    aggregate_sales,
)
from tillwatch.storage.scratch import materialise

MEASURES = ("timing", "category_mix", "sequence")


def score_logging_anomalies(
    transactions: DataFrame, min_transactions: int = 30, anomaly_threshold: float = 3.5
) -> DataFrame:
    """Return one row of anomaly scores per cashier.

    Sales without a timestamp contribute only to the category mix measure.

    Columns:
        transactions, checks: Counts of sales with a non-null ID check flag, and of checked sales.
        scored: Whether ``transactions`` is at least ``min_transactions``. If not, scores are null.
        timing_score, category_mix_score: Divergence of the cashier's check distribution from the
            estate's, by time band or by category, as a z-score across cashiers.
        sequence_score: Negative if checks are clustered, positive if they are evenly spaced.
        unusual_score: Euclidean norm of the three scores. Negative timing and category mix scores
            (closer to the estate than average) are clipped to zero.
        main_reason: The measure that contributes most.
        unusual: Whether the combined score is at least ``anomaly_threshold``.
    """
    sales = transactions.filter(all_not_null(*CASHIER_KEYS))
    time_band = when(
        all_not_null("transaction_datetime"), time_of_day_band("transaction_datetime")
    )
    dimensions = time_band.alias("timing"), col("category").alias("category_mix")
    sales_counts = materialise(aggregate_sales(sales, *CASHIER_KEYS, *dimensions))
    sequence_scores = _runs_test(count_unchecked_runs(sales)).select(
        *CASHIER_KEYS, "sequence"
    )
    measures = materialise(
        roll_up(sales_counts, *CASHIER_KEYS)
        .select(*CASHIER_KEYS, col("known").alias("transactions"), "checks")
        .withColumn("scored", col("transactions") >= min_transactions)
        .join(sequence_scores, list(CASHIER_KEYS), "left")
        .join(
            _g_tests(sales_counts.filter(col("known") > 0)), list(CASHIER_KEYS), "left"
        )
    )
    moments = [
        struct(avg(m).alias("mean"), stddev(m).alias("sd")).alias(m) for m in MEASURES
    ]
    scores = {
        f"{name}_score": coalesce(
            try_divide(
                col(name) - col(f"estate.{name}.mean"), col(f"estate.{name}.sd")
            ),
            lit(0.0),
        )
        for name in MEASURES
    }
    components = [
        greatest("timing_score", lit(0.0)),
        greatest("category_mix_score", lit(0.0)),
        F.abs("sequence_score"),
    ]
    max_position = array_position(array(*components), greatest(*components)).cast("int")
    result_cols = [*scores, "unusual_score", "main_reason"]
    return (
        measures.withColumn(
            "estate", measures.filter("scored").agg(struct(*moments)).scalar()
        )
        .withColumns(scores)
        .withColumn("unusual_score", sqrt(sum(score * score for score in components)))
        .withColumn("main_reason", element_at(lit(list(MEASURES)), max_position))
        .select(
            *CASHIER_KEYS,
            "transactions",
            "checks",
            "scored",
            *(when(col("scored"), col(name)).alias(name) for name in result_cols),
        )
        .withColumn(
            "unusual", col("scored") & (col("unusual_score") >= anomaly_threshold)
        )
    )


def _runs_test(run_counts: DataFrame) -> DataFrame:
    """Add ``sequence``, the z-score of the unchecked run count under random ordering."""
    sales = col("transactions").cast("double")
    checks = col("checks").cast("double")
    unchecked = sales - checks
    expected = unchecked * (checks + 1) / sales
    variance = try_divide(expected * (unchecked - 1) * checks, sales * (sales - 1))
    z_score = try_divide(col("runs") - expected, sqrt(variance))
    return run_counts.withColumn("sequence", z_score)


def _g_tests(sales_counts: DataFrame) -> DataFrame:
    """Compute each cashier's ``timing`` and ``category_mix`` G-test statistics as z-scores.

    A cell is a time band or a category. Its expected share of the cashier's checks is proportional
    to their sales in that cell multiplied by the estate's check rate for the cell.
    """
    cell_keys = ["measure", "cell"]
    cell_counts = materialise(
        sales_counts.unpivot(
            [*CASHIER_KEYS, "known", "checks"], ["timing", "category_mix"], *cell_keys
        )
        .filter(all_not_null("cell") | (col("measure") != "timing"))
        .groupBy(*CASHIER_KEYS, *cell_keys)
        .agg(F.sum("known").alias("known"), F.sum("checks").alias("checks"))
    )
    estate_rates = materialise(
        cell_counts.groupBy(*cell_keys).agg(
            (F.sum("checks") / F.sum("known")).alias("estate_rate")
        )
    )
    checks = col("checks")
    exposure = col("known") * col("estate_rate")
    saturated_loglik = F.sum(checks * log(try_divide(checks, exposure)))
    null_loglik = F.sum(checks) * log(try_divide(F.sum(checks), F.sum(exposure)))
    dof = nullif(count("*") - 1, lit(0))
    # The Wilson-Hilferty cube root transform makes a chi-squared statistic approximately normal.
    variance = 2 / (9 * dof)
    z_score = (cbrt(2 * (saturated_loglik - null_loglik) / dof) - 1 + variance) / sqrt(
        variance
    )
    return (
        null_safe_join(cell_counts, estate_rates, cell_keys)
        .repartition(*CASHIER_KEYS)
        .groupBy(*CASHIER_KEYS, "measure")
        .agg(z_score.alias("z_score"))
        .groupBy(*CASHIER_KEYS)
        .pivot("measure", ["timing", "category_mix"])
        .max("z_score")
    )
