"""Estimate each signal's odds ratio for a later audit failure, adjusted for the other signals."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, inline, lit, struct, when

from tillwatch.learning.newton import maximise
from tillwatch.operators.backtest import SIGNALS
from tillwatch.operators.tallies import sum_or_zero
from tillwatch.storage.scratch import materialise

TERMS = ("intercept", *SIGNALS)


def odds_ratios(outcomes: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a logistic regression and return the odds ratio and audit counts for each term.

    ``outcomes`` is the output of ``backtest.aggregate_outcomes_by_signals``. L2 regularisation
    subtracts ``penalty`` times half the sum of squared weights, including the intercept, from the
    log-likelihood. This shrinks the otherwise unstable ratios of rare signals towards 1.
    """
    outcomes = materialise(outcomes).withColumn("intercept", lit(True))
    weights = _fit_weights(outcomes, penalty)
    terms = [
        struct(
            lit(term).alias("term"),
            sum_or_zero(when(col(term), col("later_audits"))).alias("audits"),
            sum_or_zero(when(col(term), col("later_fails"))).alias("fails"),
            exp(lit(float(weight))).alias("odds_ratio"),
        )
        for term, weight in zip(TERMS, weights, strict=True)
    ]
    return outcomes.agg(array(*terms).alias("terms")).select(inline("terms"))


def _fit_weights(outcomes: DataFrame, penalty: float) -> np.ndarray:
    """Fit weights on the driver from sufficient statistics for at most 64 signal combinations."""
    rows = sorted(outcomes.select(*TERMS, "later_audits", "later_fails").collect())
    matrix = np.array(rows, dtype=float).reshape(-1, len(TERMS) + 2)
    features = matrix[:, :-2]
    audits = matrix[:, -2]
    fails = matrix[:, -1]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        log_odds = features @ weights
        probability = 1 / (1 + np.exp(-log_odds))
        log_likelihood = fails @ log_odds - audits @ np.logaddexp(0, log_odds)
        gradient = features.T @ (fails - audits * probability) - penalty * weights
        fisher_information = (
            features.T * audits * probability * (1 - probability)
        ) @ features
        hessian = -fisher_information - penalty * np.eye(len(TERMS))
        return log_likelihood - penalty * weights @ weights / 2, gradient, hessian

    return maximise(objective, np.zeros(len(TERMS)))
