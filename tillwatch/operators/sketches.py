"""Approximate aggregations using mergeable sketches, for when exact results need a costly shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from tillwatch.functions.clock import seconds_between
from tillwatch.operators import signals
from tillwatch.operators.joins import find_frequent_values
from tillwatch.operators.tallies import (
    CASHIER_CATEGORY_KEYS,
    all_not_null,
    filter_not_null,
)
from tillwatch.storage.scratch import materialise
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_COUNT_BITS = 14


def estimate_check_rate_bounds(
    stats: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Estimate the signal 1 cutoffs from approximate percentiles, in one pass over the cashiers."""
    quantiles = [thresholds.low_percentile, thresholds.high_percentile]
    estimates = percentile_approx("check_complete_rate", quantiles, PERCENTILE_ACCURACY)
    return (
        stats.filter(signals.is_eligible_for_cutoffs(thresholds))
        .agg(
            count("check_complete_rate").alias("cashiers"),
            estimates[0].alias("p05"),
            estimates[1].alias("p85"),
        )
        .withColumns(signals.clamp_cutoffs(col("p05"), col("p85"), thresholds))
    )


def active_users(transactions: DataFrame) -> DataFrame:
    """Count sales and estimate distinct users per month and category, including subtotals.

    Each sale is added to one HyperLogLog sketch. Subtotal rows, marked by null keys, are computed
    by merging the sketches.
    """
    return (
        filter_not_null(
            transactions.filter(all_not_null("user_id", "category")), "transaction_date"
        )
        .groupBy(trunc("transaction_date", "month").alias("month_start"), "category")
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("user_id", DISTINCT_COUNT_BITS).alias("users"),
        )
        .cube("month_start", "category")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        )
    )


def estimate_feed_delays(transactions: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of upload delay per shop, in seconds."""
    percentiles = (50, 95, 99)
    delay = seconds_between(col("transaction_datetime"), col("received_at"))
    estimates = percentile_approx(
        "delay", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        transactions.withColumn("delay", delay)
        .groupBy("store_number")
        .agg(
            count("delay").alias("transactions"),
            *(
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
            F.max("delay").alias("max_seconds"),
        )
        .filter(col("transactions") > 0)
    )


def find_unchecked_hotspots(
    transactions: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Find cashier and category combinations with at least ``min_share`` of all unchecked sales.

    A frequent-items sketch returns a bounded set of candidates with no false negatives. A second
    pass counts each candidate and groups all other sales into one bucket to compute the total.
    """
    unchecked = transactions.filter(
        ~col("id_check_complete") & all_not_null(*CASHIER_CATEGORY_KEYS)
    )
    key_hash = xxhash64(*CASHIER_CATEGORY_KEYS)
    is_candidate = key_hash.isin(find_frequent_values(unchecked, key_hash, min_share))
    combination = when(is_candidate, struct(*CASHIER_CATEGORY_KEYS)).alias(
        "combination"
    )
    counts = materialise(unchecked.groupBy(combination).count())
    return (
        counts.filter(all_not_null("combination"))
        .select(
            "combination.*",
            col("count").alias("unchecked_estimate"),
            counts.agg(F.sum("count")).scalar().alias("total_unchecked"),
        )
        .filter(col("unchecked_estimate") >= min_share * col("total_unchecked"))
    )
