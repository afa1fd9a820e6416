"""Stabilise check rates for low-volume cashiers by empirical Bayes shrinkage to an estate-wide prior."""

import math
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, count, lit, sort_array

from tillwatch.learning.newton import Objective, maximise
from tillwatch.operators.tallies import CASHIER_KEYS, all_not_null, aggregate_sales
from tillwatch.storage.scratch import materialise

PRIOR_BOUNDS = (0.01, 1000.0)

# The beta-binomial log-likelihood is a sum of three terms, each depending on one per-cashier count
# and a weighted sum of the parameters. Maps each count to (sign, weights of alpha and beta).
_TERMS = {
    "checks": (1, np.array([1, 0])),
    "unchecked": (1, np.array([0, 1])),
    "known_transactions": (-1, np.array([1, 1])),
}


def shrunk_check_rates(transactions: DataFrame) -> DataFrame:
    """Return each cashier's posterior mean check rate under a beta prior fitted to all cashiers."""
    cashiers = materialise(
        aggregate_sales(
            transactions.filter(all_not_null(*CASHIER_KEYS)), *CASHIER_KEYS
        ).select(*CASHIER_KEYS, col("known").alias("known_transactions"), "checks")
    )
    alpha, beta = fit_prior(cashiers)
    return cashiers.withColumns(
        {
            "prior_alpha": lit(alpha),
            "prior_beta": lit(beta),
            "shrunk_rate": (col("checks") + alpha)
            / (col("known_transactions") + alpha + beta),
        }
    )


def fit_prior(cashiers: DataFrame) -> tuple[float, float]:
    """Fit alpha and beta by maximum likelihood to per-cashier checks and known transactions."""
    objective = log_likelihood(_count_histograms(cashiers))
    lower, upper = np.log(PRIOR_BOUNDS)
    grid_points = map(np.array, product(np.linspace(lower, upper, 6), repeat=2))
    start = max(grid_points, key=lambda point: objective(point)[0])
    alpha, beta = np.clip(
        np.exp(maximise(objective, start, lower, upper)), *PRIOR_BOUNDS
    )
    return float(alpha), float(beta)


def log_likelihood(histograms: dict[str, np.ndarray]) -> Objective:
    """Build the objective over log alpha and log beta from each term's (count, frequency) array."""

    def evaluate(log_prior: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        prior = np.exp(log_prior)
        value = 0.0
        gradient = np.zeros(2)
        hessian = np.zeros((2, 2))
        for term, histogram in histograms.items():
            sign, weights = _TERMS[term]
            counts, frequencies = histogram.T
            params = weights * prior
            log_gamma_diff = _log_gamma(counts + params.sum()) - _log_gamma(
                params.sum(keepdims=True)
            )
            term_value, slope, curvature = sign * log_gamma_diff @ frequencies
            value += term_value
            gradient += slope * params
            hessian += curvature * np.outer(params, params) + np.diag(slope * params)
        return value, gradient, hessian

    return evaluate


def _count_histograms(cashiers: DataFrame) -> dict[str, np.ndarray]:
    """Collect a histogram of each per-cashier count. ``n`` sales give under ``sqrt(2n) + 1`` bins."""
    histograms = (
        cashiers.withColumn("unchecked", col("known_transactions") - col("checks"))
        .unpivot([], list(_TERMS), "term", "count")
        .groupBy("term", "count")
        .agg(array("count", count("*")).cast("array<double>").alias("entry"))
        .groupBy("term")
        .agg(sort_array(collect_list("entry")))
    )
    return {term: np.array(entries) for term, entries in sorted(histograms.collect())}


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Return log-gamma at ``x`` and its first two derivatives (digamma, trigamma) as three rows."""
    # The asymptotic series need a large argument, so shift by 20 and correct with the recurrence.
    steps = x + np.arange(20)[:, None]
    z = x + 20
    digamma = (
        np.log(z) - 1 / (2 * z) - z**-2 / 12 + z**-4 / 120 - z**-6 / 252 + z**-8 / 240
    )
    trigamma = 1 / z + z**-2 / 2 + z**-3 / 6 - z**-5 / 30 + z**-7 / 42
    return np.array(
        [
            [math.lgamma(value) for value in x],
            digamma - (1 / steps).sum(axis=0),
            trigamma + (steps**-2).sum(axis=0),
        ]
    )
