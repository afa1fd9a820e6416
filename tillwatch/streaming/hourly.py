"""Streaming hourly sales volume and check rate per shop, with a fixed lateness threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.clock import truncate_to_hour
from tillwatch.operators.quality import LATE_AFTER_HOURS, is_late_arrival
from tillwatch.operators.tallies import check_rate, all_not_null, aggregate_sales
from tillwatch.sources.feeds import RECEIVED_AT_FIELD, TRANSACTIONS
from tillwatch.storage.scratch import cached
from tillwatch.storage.tables import Table
from tillwatch.streaming.job import StreamJob

_KEY_COLUMNS = ("store_number", "hour_start")
_COUNT_COLUMNS = ("transactions", "checks", "known")


class HourlyShopChecks(StreamJob):
    """Appends each batch's counts per shop and hour, summing them during compaction.

    Lateness is determined by each sale's ``received_at``. A watermark would make it depend on batch
    boundaries and let one till with a fast clock close the hourly windows of every shop. The counts
    are additive, so the job needs no streaming state for a watermark to bound.

    Attributes:
        set_aside: Sales excluded from the counts; ``reason`` is ``late`` or ``untimed``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = LATE_AFTER_HOURS
    ) -> None:
        super().__init__(spark, folder)
        self._late_after_hours = late_after_hours
        self._counts = Table(
            spark,
            f"{folder}/hourly_shop_checks",
            "store_number string, hour_start timestamp_ntz,"
            " transactions bigint, checks bigint, known bigint",
            dated_by="hour_start",
        )
        self.set_aside = Table(
            spark,
            f"{folder}/uncounted_transactions",
            f"{TRANSACTIONS.schema}, {RECEIVED_AT_FIELD}, reason string",
        )

    def hours(self) -> DataFrame:
        """Return the aggregated counts and check rate, one row per shop and hour."""
        return (
            _sum_counts(self._counts.read())
            .withColumn("check_rate", check_rate())
            .drop("known")
        )

    def writers(self, raw_sales: DataFrame) -> dict[str, DataStreamWriter]:
        missing_timestamp = ~all_not_null("transaction_datetime")
        is_late = is_late_arrival(self._late_after_hours)
        reason = when(missing_timestamp, "untimed").when(is_late, "late")
        sales = TRANSACTIONS.typed(raw_sales, "received_at").withColumn(
            "reason", reason
        )
        return {"hourly": sales.writeStream.foreachBatch(self._take_in)}

    def _take_in(self, sales: DataFrame, batch_id: int) -> None:
        hour = truncate_to_hour(col("transaction_datetime")).alias("hour_start")
        with cached(sales):
            counts = aggregate_sales(
                sales.filter(~all_not_null("reason")), "store_number", hour
            )
            self._counts.append(self._counts.clustered(counts), batch_id, _sum_counts)
            self.set_aside.append(sales.filter(all_not_null("reason")), batch_id)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
