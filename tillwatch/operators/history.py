"""An additive aggregate of both feeds, holding all the state needed to refresh the training flags.

It has one row of counts per cashier and category, and one per user, category and date with a failed
audit. Only the latter have a ``test_purchase_date``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillwatch.operators.signals import is_recent
from tillwatch.operators.tallies import (
    CASHIER_CATEGORY_KEYS,
    SALES_COUNTS_SCHEMA,
    all_not_null,
    roll_up,
    aggregate_sales,
)
from tillwatch.thresholds import Thresholds

KEY_COLUMNS = (*CASHIER_CATEGORY_KEYS, "test_purchase_date")

SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in CASHIER_CATEGORY_KEYS),
        "test_purchase_date date",
        SALES_COUNTS_SCHEMA,
    ]
)


def build_events(transactions: DataFrame, audits: DataFrame) -> DataFrame:
    """Union sales with dated failed audits. A failure counts against its user at every shop."""
    failed_audits = audits.filter(
        ~col("test_purchase_pass") & all_not_null("test_purchase_date")
    )
    return transactions.unionByName(
        failed_audits.drop("store_number"), allowMissingColumns=True
    )


def build_history(transactions: DataFrame, audits: DataFrame, *by: Column) -> DataFrame:
    """Aggregate sales and audits into a history, with ``by`` as optional extra grouping columns."""
    return aggregate_sales(build_events(transactions, audits), *by, *KEY_COLUMNS)


def without_expired(
    history: DataFrame, today: Column, thresholds: Thresholds
) -> DataFrame:
    """Drop expired failed audits. ``today`` only advances, so they can never count again."""
    recent = is_recent("test_purchase_date", today, thresholds)
    return history.filter(coalesce(recent, lit(True)))


def merge_histories(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Union two histories and re-aggregate them by key."""
    return roll_up(earlier.unionByName(later), *KEY_COLUMNS)


def get_category_counts(history: DataFrame) -> DataFrame:
    """Return a history's sales counts, as input for ``signals.build_cashier_profiles``."""
    return history.filter(~all_not_null("test_purchase_date"))


def get_fail_counts(history: DataFrame) -> DataFrame:
    """Return the failed audit counts, as input for ``signals.compute_flags_from_profiles``."""
    return history.filter(all_not_null("test_purchase_date")).withColumnRenamed(
        "transactions", "fails"
    )
