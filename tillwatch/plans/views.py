"""Expose the models as temporary views that can be queried with SQL."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwatch.operators import scorecards, signals
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    CASHIER_CATEGORY_KEYS,
    get_latest_date,
    aggregate_sales,
)
from tillwatch.plans.warehouse import Warehouse
from tillwatch.sources.feeds import AUDITS, SHOPS, TRANSACTIONS
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def register_signal_views(
    transactions: DataFrame,
    audits: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> list[str]:
    """Create or replace the seven signal views and return their names. Evaluation is lazy."""
    cashier_counts = aggregate_sales(transactions, *CASHIER_KEYS)
    category_counts = aggregate_sales(transactions, *CASHIER_CATEGORY_KEYS)
    check_stats = signals.compute_check_rate_stats(cashier_counts)
    pass_stats = signals.compute_pass_rate_stats(cashier_counts)
    category_stats = signals.compute_category_stats(category_counts)
    profiles = signals.build_cashier_profiles(category_counts, thresholds)
    as_of_date = get_latest_date(transactions)
    fail_counts = signals.count_audit_fails(audits)
    return _register_views(
        {
            "user_check_rate_stats": check_stats,
            "user_check_rate_flags": signals.add_check_rate_flags(
                check_stats, thresholds
            ),
            "user_pass_rate_flags": signals.add_pass_rate_flags(pass_stats, thresholds),
            "recent_test_purchase_fails": signals.get_recent_audit_fails(
                audits, as_of_date, thresholds
            ),
            "user_category_check_rate_stats": category_stats,
            "user_category_check_rate_flags": signals.add_category_flags(
                category_stats, thresholds
            ),
            "training_flags": signals.compute_flags_from_profiles(
                profiles, fail_counts, thresholds
            ),
        }
    )


def register_views(
    warehouse: Warehouse, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> list[str]:
    """Create or replace views for the three tables and nine models, and return the model names.

    The views are refreshed whenever this session modifies a table through the warehouse.
    """
    shops = warehouse.shops()
    transactions = warehouse.transactions()
    audits = warehouse.audits()
    _register_views(
        {SHOPS.table: shops, TRANSACTIONS.table: transactions, AUDITS.table: audits}
    )
    warehouse.keep_views_current(lambda: register_views(warehouse, thresholds))
    audit_views = {
        "shop_overall_performance": scorecards.shop_performance(audits, shops),
        "test_purchases_processed": scorecards.with_time_labels(audits),
    }
    return register_signal_views(transactions, audits, thresholds) + _register_views(
        audit_views
    )


def describe_views(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Query each view by name and return its row count and column names."""
    views = {name: spark.table(name) for name in names}
    descriptions = [
        view.agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            lit(",".join(view.columns)).alias("column_names"),
        )
        for name, view in views.items()
    ]
    return reduce(DataFrame.unionByName, descriptions)


def _register_views(views: Mapping[str, DataFrame]) -> list[str]:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
