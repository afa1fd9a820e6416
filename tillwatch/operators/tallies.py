"""Additive counts of sales and audits, from which every rate is derived.

Nearly every job starts by aggregating rows to counts. Spark partially aggregates within each task
before the shuffle, so skewed keys, such as a shop or login with a third of all rows, add no cost.
Unlike rates, counts can also be summed across batches.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    spark_partition_id,
    try_divide,
    unix_date,
)

CASHIER_KEYS = ("store_number", "user_id")
CASHIER_CATEGORY_KEYS = (*CASHIER_KEYS, "category")

COUNT_COLUMNS = ("transactions", "known", "checks", "outcomes", "passes")
SALES_COUNTS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in COUNT_COLUMNS), "last_date date"]
)


def aggregate_sales(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Count sales per ``keys``.

    Columns:
        transactions: All sales.
        known: Sales with a non-null ``id_check_complete``.
        checks: Sales with a completed ID check.
        outcomes: Completed checks with a non-null ``id_check_passed``.
        passes: Completed checks that the customer passed.
        last_date: The latest sale's date.
    """
    checked = col("id_check_complete")
    passed = col("id_check_passed")
    return transactions.groupBy(*keys).agg(
        count("*").alias("transactions"),
        count(checked).alias("known"),
        count_if(checked).alias("checks"),
        count_if(checked & passed.isNotNull()).alias("outcomes"),
        count_if(checked & passed).alias("passes"),
        F.max("transaction_date").alias("last_date"),
    )


def merge_count_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial sales counts."""
    return [
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.max("last_date").alias("last_date"),
    ]


def roll_up(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up sales counts to a coarser grain, or across batches."""
    return counts.groupBy(*keys).agg(*merge_count_aggs())


def aggregate_sales_high_cardinality(
    transactions: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    together: Sequence[str],
) -> DataFrame:
    """Run ``aggregate_sales`` on nearly unique keys, using ``num_partitions`` partitions.

    Map-side aggregation would hold most of each input split in memory, so sales are repartitioned
    first. The input partition ID acts as a salt to spread hot keys. The result is partitioned by
    ``together``, a subset of ``keys``.
    """
    salted_sales = transactions.withColumn("split", spark_partition_id())
    partial_counts = aggregate_sales(
        salted_sales.repartition(num_partitions, *keys, "split"), *keys, "split"
    )
    return roll_up(partial_counts.repartition(num_partitions, *together), *keys)


def repartition_for_exchange_reuse(counts: DataFrame, *keys: str) -> DataFrame:
    """Repartition counts by ``keys`` so that all branches of a query share a single scan.

    Column pruning gives each branch a different projection, which prevents exchange reuse.
    Packing the counts into an array avoids this, because Spark cannot prune array elements.
    """
    packed = counts.withColumn("packed", array(*COUNT_COLUMNS, unix_date("last_date")))
    unpacked = {name: col("packed")[index] for index, name in enumerate(COUNT_COLUMNS)}
    unpacked["last_date"] = date_from_unix_date(
        col("packed")[len(COUNT_COLUMNS)].cast("int")
    )
    return packed.repartition(*keys).withColumns(unpacked).drop("packed")


def check_rate() -> Column:
    """Return the ID check rate among sales with a known check status."""
    return try_divide("checks", "known")


def check_pass_rate() -> Column:
    """Return the pass rate among ID checks with a known outcome."""
    return try_divide("passes", "outcomes")


def aggregate_audits(audits: DataFrame, *keys: Column | str) -> DataFrame:
    """Count audits (``test_purchases``) and passed audits (``audit_passes``) per ``keys``."""
    return audits.groupBy(*keys).agg(
        count("*").alias("test_purchases"),
        count_if("test_purchase_pass").alias("audit_passes"),
    )


def audit_pass_rate() -> Column:
    """Return the audit pass rate. Audits with a null outcome count as not passed."""
    return try_divide("audit_passes", "test_purchases")


def get_latest_date(df: DataFrame, column: str = "transaction_date") -> Column:
    """Return the latest sale date as a scalar subquery, usable in any other DataFrame.

    It serves as the as-of date, so results depend on the data and never on the system clock.
    """
    return df.agg(F.max(column)).scalar()


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def all_not_null(*columns: str) -> Column:
    """True where none of ``columns`` is null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive derived column, such as a parsed timestamp, is null.

    Predicate pushdown inlines a column's expression into every filter on it, so a plain filter
    would parse each value two or three times. Producing the column with ``explode`` blocks this.
    """
    return df.withColumn(column, explode(array(column))).filter(all_not_null(column))
