"""Daily sales and check counts per shop, updated incrementally with late-arriving sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    collect_list,
    flatten,
    lit,
    size,
)

from tillwatch.operators.tallies import all_not_null, aggregate_sales
from tillwatch.session import get_parallelism
from tillwatch.storage.scratch import materialise
from tillwatch.storage.tables import Table

_KEY_COLUMNS = ("transaction_date", "store_number")
_COUNT_COLUMNS = ("transactions", "checks", "added_transactions")


class DailySummary:
    """A summary table partitioned by date, so late sales rewrite only the affected partitions.

    Attributes:
        table: The underlying table. ``late_batches`` lists the batches already merged into a date,
            so that a replayed batch can be detected and skipped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(
            spark,
            f"{folder}/daily_shop_summary",
            "transaction_date date, store_number string, transactions bigint, checks bigint,"
            " added_transactions bigint, late_batches array<string>",
            dated_by="transaction_date",
            period="day",
        )

    def rebuild(self, transactions: DataFrame) -> None:
        """Recompute the summary from ``transactions`` and overwrite the whole table."""
        late_batch_defaults = {
            "added_transactions": lit(0).cast("long"),
            "late_batches": array().cast("array<string>"),
        }
        # Each date has one row per shop and fits in one file, so spread the dates across all write tasks.
        num_partitions = get_parallelism(transactions.sparkSession)
        daily_counts = _aggregate_daily_counts(transactions).repartition(
            num_partitions, "transaction_date"
        )
        self.table.replace(daily_counts.withColumns(late_batch_defaults))

    def add_late(self, transactions: DataFrame, batch_name: str) -> None:
        """Merge a batch of late sales into the affected partitions without rereading earlier sales."""
        late_counts = materialise(
            _aggregate_daily_counts(transactions).withColumn(
                "added_transactions", col("transactions")
            )
        )

        def merge_late_counts(existing: DataFrame) -> DataFrame:
            already_merged = existing.filter(array_contains("late_batches", batch_name))
            pending = late_counts.join(already_merged, "transaction_date", "left_anti")
            batch_names = array_union(
                flatten(collect_list("late_batches")), lit([batch_name])
            )
            return (
                existing.unionByName(pending, allowMissingColumns=True)
                .repartition("transaction_date")
                .groupBy(*_KEY_COLUMNS)
                .agg(
                    *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                    batch_names.alias("late_batches"),
                )
            )

        self.table.update(self.table.periods_of(late_counts), merge_late_counts)

    def read(self) -> DataFrame:
        """Return the summary. ``rewritten`` marks dates on which a late batch updated any shop."""
        rewritten = (size("late_batches") > 0).alias("rewritten")
        return self.table.read().select(*_KEY_COLUMNS, *_COUNT_COLUMNS, rewritten)


def _aggregate_daily_counts(transactions: DataFrame) -> DataFrame:
    dated_sales = transactions.filter(all_not_null("transaction_date"))
    return aggregate_sales(dated_sales, *_KEY_COLUMNS).select(
        *_KEY_COLUMNS, "transactions", "checks"
    )
