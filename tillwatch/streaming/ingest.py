"""Stream till uploads into a typed table, with or without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.operators.joins import deduplicate_hot_key_rows
from tillwatch.operators.tallies import all_not_null
from tillwatch.sources.feeds import RECEIVED_AT_FIELD, TRANSACTIONS
from tillwatch.sources.landing import get_landing_schema
from tillwatch.storage.scratch import cached
from tillwatch.storage.tables import DayCount, Table
from tillwatch.streaming.job import StreamJob

# Maximum batch size for which the row hashes are small enough to broadcast.
SMALL_BATCH_ROWS = 500_000


class TransactionIngest(StreamJob):
    """Writes every uploaded row exactly once, quarantining invalid rows without failing the stream.

    Attributes:
        transactions: The typed rows, with ``received_at``.
        quarantine: Raw rows with an unparseable value; ``reason`` names the column.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.transactions = Table(
            spark,
            f"{folder}/transactions",
            f"{TRANSACTIONS.schema}, {RECEIVED_AT_FIELD}",
            dated_by="transaction_date",
        )
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            f"{get_landing_schema(TRANSACTIONS)}, reason string",
        )

    def writers(self, raw_sales: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ingest": raw_sales.writeStream.foreachBatch(self._store)}

    def _store(self, raw_sales: DataFrame, batch_id: int) -> None:
        sales_with_reason = raw_sales.withColumn(
            "reason", TRANSACTIONS.first_unreadable()
        )
        valid_sales = TRANSACTIONS.typed(
            sales_with_reason.filter(~all_not_null("reason")), "received_at"
        )
        self.transactions.append(valid_sales, batch_id)
        self.quarantine.append(
            sales_with_reason.filter(all_not_null("reason")), batch_id
        )


class DeduplicatedIngest(StreamJob):
    """Deduplicates rows on ID and all typed values, keeping the first. Null-ID rows are all kept.

    A duplicate can arrive arbitrarily late, so no watermark could bound a state store. Duplicates
    share a date, however, so each batch is only compared with the stored rows for its own dates.

    Attributes:
        transactions: The typed, deduplicated rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.transactions = Table(
            spark,
            f"{folder}/distinct_transactions",
            TRANSACTIONS.schema,
            dated_by="transaction_date",
            period="week",
            in_date_order=True,
        )

    def writers(self, raw_sales: DataFrame) -> dict[str, DataStreamWriter]:
        sales = TRANSACTIONS.typed(raw_sales)
        return {"deduplicate": sales.writeStream.foreachBatch(self._store_new)}

    def _store_new(self, sales: DataFrame, batch_id: int) -> None:
        table = self.transactions
        has_id = all_not_null("transaction_id")
        with cached(sales):
            day_counts = table.day_counts(sales.filter(has_id))
            stored_sales = table.read_days_of(day_counts).filter(has_id)
            new_sales = _deduplicate_against_stored(
                sales.filter(has_id), day_counts, stored_sales, table
            )
            table.append(
                new_sales.unionByName(table.clustered(sales.filter(~has_id))), batch_id
            )


def _deduplicate_against_stored(
    sales: DataFrame, day_counts: list[DayCount], stored_sales: DataFrame, table: Table
) -> DataFrame:
    """Return distinct ``sales`` not in ``stored_sales``, partitioned for ``table`` in one shuffle.

    For small batches, a semi join on row hashes first narrows the stored rows to candidate
    duplicates without shuffling them. The final comparison uses the full column values.
    ``day_counts`` holds the per-day row counts of ``sales``.
    """
    if sum(day.size for day in day_counts) <= SMALL_BATCH_ROWS:
        fingerprint = xxhash64(*TRANSACTIONS.fields).alias("fingerprint")
        batch_fingerprints = sales.select(fingerprint).distinct()
        candidates = stored_sales.select("*", fingerprint).join(
            batch_fingerprints, "fingerprint", "left_semi"
        )
        size_estimates = day_counts
        stored_sales = candidates.drop("fingerprint")
    else:
        size_estimates = day_counts + table.day_counts(stored_sales)
        sales = deduplicate_hot_key_rows(sales, sales.columns)
    combined = sales.unionByName(
        stored_sales.withColumn("stored", lit(True)), allowMissingColumns=True
    )
    return (
        table.dealt(combined, size_estimates)
        .groupBy("task", *sales.columns)
        .agg(count("stored").alias("times_stored"))
        .filter(col("times_stored") == 0)
        .select(*sales.columns)
    )
