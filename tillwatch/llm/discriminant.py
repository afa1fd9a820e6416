"""Document quality classifier that fits one Gaussian per label over document statistics.

Covariance shrinkage follows Friedman, "Regularized Discriminant Analysis" (1989).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    flatten,
    lit,
    log1p,
    posexplode,
    sqrt,
    transform,
)

from tillwatch.llm.statistics import rate_features, with_labels, with_statistics
from tillwatch.llm.tasks import checkpoint_to_storage, make_vector_udf

VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class ClassMoments:
    """Row count, mean and covariance of one class."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Gaussian:
    """Multivariate Gaussian that stores its inverse Cholesky factor for fast Mahalanobis distances."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian, computing the Cholesky decomposition of ``covariance`` once."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(cholesky), -np.log(np.diag(cholesky)).sum())

    def log_density(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log density of each feature vector, up to a constant shared by all classes."""
        mahalanobis = np.square((vectors - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_scale - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """Binary classifier holding the prior log odds of label 1 and the densities of labels 0 and 1."""

    prior: float
    densities: tuple[Gaussian, ...]

    @classmethod
    def fit(
        cls, moments_by_label: dict[int, ClassMoments], pooling: float, shrinkage: float
    ) -> "Discriminant":
        """Fit the model, shrinking each covariance towards the pooled one, then the overall diagonal."""
        counts = np.array(
            [
                moments_by_label[label].count if label in moments_by_label else 0
                for label in (0, 1)
            ]
        )
        prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior, ())
        negative = moments_by_label[0]
        positive = moments_by_label[1]
        weights = counts / counts.sum()
        pooled_cov = weights[0] * negative.covariance + weights[1] * positive.covariance
        total_variance = np.diag(pooled_cov) + weights.prod() * np.square(
            positive.mean - negative.mean
        )

        def fit_density(moments: ClassMoments) -> Gaussian:
            blended_cov = (1 - pooling) * moments.covariance + pooling * pooled_cov
            target = np.diag(shrinkage * total_variance + VARIANCE_FLOOR)
            return Gaussian.of(moments.mean, (1 - shrinkage) * blended_cov + target)

        return cls(prior, (fit_density(negative), fit_density(positive)))

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature vector."""
        log_odds = np.full(len(vectors), self.prior)
        for sign, density in zip((-1, 1), self.densities):
            log_odds += sign * density.log_density(vectors)
        return np.exp(-np.logaddexp(0, -log_odds))


def features() -> Column:
    """Build the feature array, using log word count and square-root rates to approximate normality."""
    return array(log1p("n_words"), *map(sqrt, rate_features()))


def class_moments(labelled_df: DataFrame) -> dict[int, ClassMoments]:
    """Compute the moments of the ``features`` column per ``quality`` label, over all rows."""
    vector = concat(array(lit(1.0)), "features")
    outer_product = flatten(
        transform("vector", lambda a: transform("vector", lambda b: a * b))
    )
    products_df = labelled_df.withColumn("vector", vector).select(
        "quality", posexplode(outer_product)
    )
    sums = sorted(products_df.groupBy("quality", "pos").agg(F.sum("col")).collect())
    moments_by_label = {}
    for label in {row[0] for row in sums}:
        moments = np.array([total for quality, _, total in sums if quality == label])
        count = moments[0]
        moments = moments.reshape(round(len(moments) ** 0.5), -1) / count
        mean = moments[0, 1:]
        moments_by_label[label] = ClassMoments(
            int(count), mean, moments[1:, 1:] - np.outer(mean, mean)
        )
    return moments_by_label


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
    threshold: float = 0.3,
) -> DataFrame:
    """Train the quality classifier on all ``labels`` and score every document.

    The score depends only on the full text; null text is scored as an empty string. Each input row
    produces one output row, so duplicates are preserved and empty input gives empty output. Null
    labels are ignored. If either class is missing, every score is the smoothed proportion of label
    1, or 0.5 when there are no labels. Columns other than ``doc_id`` and ``text`` are ignored.

    Returns:
        ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if ``score >= threshold``, else 0).
    """
    stats_df = with_statistics(documents.select("doc_id", "text"))
    features_df = checkpoint_to_storage(stats_df.drop("text")).select(
        "doc_id", features().alias("features")
    )
    model = Discriminant.fit(
        class_moments(with_labels(features_df, labels)), pooling, shrinkage
    )
    score_udf = make_vector_udf(documents.sparkSession, model.scores)
    scored_df = features_df.select("doc_id", score_udf("features").alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
