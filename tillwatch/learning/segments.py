"""Cluster cashiers into up to four behaviour segments with k-means on check and pass rates."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    hypot,
    lit,
    when,
)

from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    check_pass_rate,
    check_rate,
    aggregate_sales,
    sum_or_zero,
)
from tillwatch.storage.scratch import materialise
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

FEATURES = ("check_complete_rate", "check_pass_rate")


def behaviour_segments(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    tolerance: float = 0.005,
) -> DataFrame:
    """Assign each cashier with a scored pass rate a segment, numbered by ascending check rate.

    Clusters are initialised from the four quadrants around the mean rather than from random
    centroids, so segments are comparable across runs. This is why MLlib is not used. Iteration
    stops when the fraction of cashiers that would be reassigned is at most ``tolerance``.
    """
    cashiers = materialise(
        aggregate_sales(transactions, *CASHIER_KEYS)
        .filter(col("checks") > thresholds.min_checks)
        .select(
            *CASHIER_KEYS,
            check_rate().alias(FEATURES[0]),
            check_pass_rate().alias(FEATURES[1]),
        )
        .dropna()
    )
    points = materialise(cashiers.groupBy(*FEATURES).count())
    single_cluster = lit(0)
    centroids = _compute_centroids(points, single_cluster, single_cluster)
    if not centroids:
        return cashiers.withColumn("segment", lit(1))

    above_x, above_y = (
        (col(feature) > centroids[0][feature]).cast("int") for feature in FEATURES
    )
    cluster = above_x * 2 + above_y
    centroids = _compute_centroids(points, cluster, single_cluster)
    while True:
        next_cluster = _nearest_centroid(centroids)
        next_centroids = _compute_centroids(points, next_cluster, cluster)
        if sum(c.moved for c in next_centroids) <= tolerance * sum(
            c.cashiers for c in next_centroids
        ):
            break
        cluster, centroids = next_cluster, next_centroids
    cluster_order = lit([centroid.cluster for centroid in centroids])
    return cashiers.withColumn(
        "segment", array_position(cluster_order, cluster).cast("int")
    )


def _compute_centroids(
    points: DataFrame, cluster: Column, previous_cluster: Column
) -> list[Row]:
    """Return each cluster's centroid, size and reassignment count, sorted by centroid."""
    weight = col("count")
    # Sum as decimals so the result does not depend on task completion order.
    sums = {
        feature: F.sum((col(feature) * weight).cast("decimal(28, 14)"))
        for feature in FEATURES
    }
    centroids = points.groupBy(cluster.alias("cluster")).agg(
        *(
            (value.cast("double") / F.sum(weight)).alias(feature)
            for feature, value in sums.items()
        ),
        F.sum(weight).alias("cashiers"),
        sum_or_zero(when(cluster != previous_cluster, weight)).alias("moved"),
    )
    return sorted(
        centroids.collect(),
        key=lambda centroid: [centroid[feature] for feature in FEATURES],
    )


def _nearest_centroid(centroids: list[Row]) -> Column:
    """Return the 1-based position in ``centroids`` of each point's nearest centroid."""
    distances = array(
        *(
            hypot(*(col(feature) - c[feature] for feature in FEATURES))
            for c in centroids
        )
    )
    return array_position(distances, array_min(distances))
