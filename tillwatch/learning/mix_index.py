"""Estimate each cashier's propensity to check ID, adjusted for category and hour of day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, struct

from tillwatch.operators.tallies import CASHIER_KEYS, all_not_null, aggregate_sales
from tillwatch.storage.scratch import cached, materialise


def mix_adjusted_check_index(
    transactions: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute each cashier's observed-to-expected check ratio for their sales mix; 1 is typical.

    The check probability is modelled as the cashier's index times the rate for the stratum, a
    category and hour held in the ``setting`` column. The two are fitted alternately. Counts stay
    partitioned by cashier throughout, so each iteration shuffles only per-stratum sums.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    stratum = struct("category", hour("transaction_datetime").alias("hour")).alias(
        "setting"
    )
    sales_counts = (
        aggregate_sales(
            transactions.filter(all_not_null(*CASHIER_KEYS, "id_check_complete")),
            *CASHIER_KEYS,
            stratum
        )
        .select(*CASHIER_KEYS, "setting", "transactions", "checks")
        .repartition(*CASHIER_KEYS)
        .sortWithinPartitions(*CASHIER_KEYS)
    )
    cashier_window = Window.partitionBy(*CASHIER_KEYS)
    checks = F.sum("checks")
    expected = F.sum(col("transactions") * col("rate"))
    with cached(sales_counts):
        rates = _setting_rates(sales_counts, lit(1.0))
        for _ in range(iterations - 1):
            check_index = _smoothed_index(
                checks.over(cashier_window), expected.over(cashier_window)
            )
            rates = _setting_rates(sales_counts.join(rates, "setting"), check_index)
        return materialise(
            sales_counts.join(rates, "setting")
            .groupBy(*CASHIER_KEYS)
            .agg(
                F.sum("transactions").alias("transactions"),
                checks.alias("checks"),
                expected.alias("expected_checks"),
                _smoothed_index(checks, expected).alias("check_index"),
            )
        )


def _smoothed_index(checks: Column, expected: Column) -> Column:
    """Apply add-one smoothing to shrink the index towards 1 for low-volume cashiers."""
    return (checks + 1) / (expected + 1)


def _setting_rates(sales_counts: DataFrame, check_index: Column) -> DataFrame:
    weighted_counts = sales_counts.withColumn(
        "exposure", col("transactions") * check_index
    )
    rate = F.sum("checks") / F.sum("exposure")
    return materialise(weighted_counts.groupBy("setting").agg(rate.alias("rate")))
