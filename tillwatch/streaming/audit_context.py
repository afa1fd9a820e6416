"""Join each failed audit to the cashier's preceding sales for the manager's check-in."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, sequence
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions import clock
from tillwatch.operators.joins import find_hot_keys, salted_join
from tillwatch.operators.tallies import CASHIER_KEYS, all_not_null
from tillwatch.sources.feeds import AUDITS, TRANSACTIONS
from tillwatch.storage.scratch import cached
from tillwatch.storage.tables import Table
from tillwatch.streaming.job import StreamJob

_CASHIER_FIELDS = "store_number string, user_id string"
_AUDIT_FIELDS = "test_purchase_id string, test_purchase_datetime timestamp_ntz"
_SALE_FIELDS = (
    "transaction_id string, transaction_datetime timestamp_ntz,"
    " category string, id_check_complete boolean"
)
_JOIN_KEYS = (*CASHIER_KEYS, "slot")
_AUDIT_COLUMNS = (
    *CASHIER_KEYS,
    "test_purchase_id",
    "test_purchase_date",
    "test_purchase_datetime",
)
_SALE_COLUMNS = (
    *CASHIER_KEYS,
    "transaction_id",
    "transaction_date",
    "transaction_datetime",
    "category",
    "id_check_complete",
)


class FailedAuditContext(StreamJob):
    """Joins failed audits to the same cashier's sales in the preceding ``minutes``.

    Either side can arrive arbitrarily late, so a stream-stream join would keep every sale in state
    indefinitely. Instead, both sides are stored by date and each batch is joined to the dates its
    time windows overlap. A match is written by the batch containing the later-arriving row.

    Attributes:
        context: The matched audit-sale pairs.
    """

    feeds = (TRANSACTIONS, AUDITS)

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 60) -> None:
        super().__init__(spark, folder)
        self._reach_seconds = 60 * minutes
        self._sales = Table(
            spark,
            f"{folder}/state/timed_sales",
            f"{_CASHIER_FIELDS}, {_SALE_FIELDS}, transaction_date date",
            dated_by="transaction_date",
            period="week",
            in_date_order=True,
        )
        self._fails = Table(
            spark,
            f"{folder}/state/timed_fails",
            f"{_CASHIER_FIELDS}, {_AUDIT_FIELDS}, test_purchase_date date",
            dated_by="test_purchase_date",
            in_date_order=True,
        )
        self.context = Table(
            spark,
            f"{folder}/failed_audit_context",
            f"{_CASHIER_FIELDS}, {_AUDIT_FIELDS}, {_SALE_FIELDS}",
        )

    def writers(
        self, raw_sales: DataFrame, raw_audits: DataFrame
    ) -> dict[str, DataStreamWriter]:
        sales = TRANSACTIONS.typed(raw_sales).select(*_SALE_COLUMNS)
        failures = (
            AUDITS.typed(raw_audits)
            .filter(~col("test_purchase_pass"))
            .select(*_AUDIT_COLUMNS)
        )
        events = sales.unionByName(failures, allowMissingColumns=True).filter(
            all_not_null(*CASHIER_KEYS)
        )
        return {"audit_context": events.writeStream.foreachBatch(self._take_in)}

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        sold_at = col("transaction_datetime")
        tested_at = col("test_purchase_datetime")
        lookback = clock.seconds_interval(self._reach_seconds)
        with cached(events):
            new_sales = events.filter(sold_at.isNotNull()).select(*_SALE_COLUMNS)
            new_failures = events.filter(tested_at.isNotNull()).select(*_AUDIT_COLUMNS)
            stored_sales = _read_date_ranges(
                self._sales, new_failures, tested_at - lookback, tested_at
            )
            stored_failures = _read_date_ranges(
                self._fails, new_sales, sold_at, sold_at + lookback
            )
            hot_keys = find_hot_keys(self._slotted(new_sales), _JOIN_KEYS)
            # Sales far outnumber failures, so only the new failures take part in both joins.
            new_sale_matches = self._pair(
                stored_failures.unionByName(new_failures), new_sales, hot_keys
            )
            stored_sale_matches = self._pair(new_failures, stored_sales, hot_keys)
            # Write the matches first so they are never computed from state that includes this batch.
            self.context.append(
                new_sale_matches.unionByName(stored_sale_matches), batch_id
            )
            self._sales.append(self._sales.clustered(new_sales), batch_id)
            self._fails.append(self._fails.clustered(new_failures), batch_id)

    def _slotted(self, sales: DataFrame) -> DataFrame:
        time_bucket = clock.time_bucket(
            col("transaction_datetime"), self._reach_seconds
        )
        return sales.withColumn("slot", time_bucket)

    def _pair(
        self, failures: DataFrame, sales: DataFrame, hot_keys: list[int]
    ) -> DataFrame:
        """Join on cashier and time bucket to reduce shared-login skew and limit candidate pairs."""
        sold_at = col("transaction_datetime")
        tested_at = col("test_purchase_datetime")
        window_seconds = self._reach_seconds
        audit_bucket = clock.time_bucket(tested_at, window_seconds)
        bucketed_failures = failures.withColumn(
            "slot", explode(array(audit_bucket - 1, audit_bucket))
        )
        candidates = salted_join(
            self._slotted(sales), bucketed_failures, _JOIN_KEYS, "inner", hot_keys
        )
        return candidates.filter(
            sold_at.between(
                tested_at - clock.seconds_interval(window_seconds), tested_at
            )
        )


def _read_date_ranges(
    table: Table, df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Read ``table`` for the dates between ``start`` and ``end`` of any row in ``df``."""
    if not table.periods():
        return table.read()
    dates = explode(sequence(start.cast("date"), end.cast("date")))
    return table.read_days_of(df.select(dates.alias(table.dated_by)))
