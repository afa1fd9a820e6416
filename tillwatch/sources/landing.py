"""Readers for the landing zone, where raw feeds are stored as Parquet with string fields."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import feeds
from tillwatch.sources.feeds import AUDITS, SESSIONS, SHOPS, TRANSACTIONS, Feed


def get_landing_schema(feed: Feed) -> str:
    """Return a feed's raw schema, plus the ``received_at`` arrival time for dated feeds."""
    return (
        f"{feed.text_schema}, {feeds.RECEIVED_AT_FIELD}"
        if feed.event
        else feed.text_schema
    )


@dataclass(frozen=True)
class LandingReader:
    """Reads ``<folder>/<name>.parquet``. Typed readers convert invalid values to null."""

    spark: SparkSession
    folder: str

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed without parsing it."""
        return self._read(feed.name, get_landing_schema(feed))

    def shops(self) -> DataFrame:
        """Read the typed shop dimension."""
        return SHOPS.typed(self.raw(SHOPS))

    def transactions(self) -> DataFrame:
        """Read typed till transactions, with ``received_at``."""
        return TRANSACTIONS.typed(self.raw(TRANSACTIONS), "received_at")

    def audits(self) -> DataFrame:
        """Read typed audit reports, with ``received_at``."""
        return AUDITS.typed(self.raw(AUDITS), "received_at")

    def sessions(self) -> DataFrame:
        """Read typed training session records."""
        return SESSIONS.typed(self.raw(SESSIONS))

    def amendments(self) -> DataFrame:
        """Read raw corrections to till transactions."""
        return self._read("transaction_amendments", feeds.AMENDMENT_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Read unvalidated CSV deliveries, one file per row."""
        return self._read("csv_deliveries", feeds.DELIVERY_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
