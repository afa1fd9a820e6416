"""Data quality reports for the feeds: orphaned records, duplicates, gaps, delays and inconsistencies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.parsing import parse_store_number
from tillwatch.operators import quality, sketches
from tillwatch.operators.joins import salted_join
from tillwatch.sources.feeds import AUDITS, FEEDS, SHOPS, TEXT, TRANSACTIONS
from tillwatch.sources.landing import LandingReader


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw text column for missing, unparseable, distinct and overlong values."""
    landing = LandingReader(spark, data_dir)
    tables = [(landing.raw(feed), feed.name, feed.fields) for feed in FEEDS]
    amendment_fields = {"action": TEXT, **TRANSACTIONS.fields}
    tables.append((landing.amendments(), "transaction_amendments", amendment_fields))
    return reduce(
        DataFrame.unionByName, (quality.profile_columns(*table) for table in tables)
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that would fail a strict load or invalidate an amendment, with its source."""
    landing = LandingReader(spark, data_dir)
    tables = [
        (landing.raw(feed), feed.name, feed.fields) for feed in (TRANSACTIONS, AUDITS)
    ]
    tables.append((landing.amendments(), "transaction_amendments", TRANSACTIONS.fields))
    return reduce(
        DataFrame.unionByName,
        (quality.find_unparseable_values(*table) for table in tables),
    )


def orphaned_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store numbers that have sales or audits but are not in the shop list."""
    landing = LandingReader(spark, data_dir)
    return quality.find_orphaned_stores(
        landing.shops(), landing.transactions(), landing.audits()
    )


def orphaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that the load counts as orphans, so their store numbers can be fixed upstream."""
    landing = LandingReader(spark, data_dir)
    # Parse only the join key before the anti join, so the other fields are parsed for few rows.
    store_number = parse_store_number(col("store_number"))
    sales = landing.raw(TRANSACTIONS).withColumn("store_number", store_number)
    orphans = salted_join(sales, landing.shops(), ["store_number"], "left_anti")
    return TRANSACTIONS.typed(orphans, "received_at")


def store_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store numbers that collide when truncated to three characters or are listed twice."""
    landing = LandingReader(spark, data_dir)
    return quality.find_store_key_collisions(
        *map(landing.raw, (SHOPS, TRANSACTIONS, AUDITS))
    )


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction and audit IDs, distinguishing exact duplicates from conflicts."""
    landing = LandingReader(spark, data_dir)
    duplicate_sales = quality.find_duplicate_ids(landing.transactions(), TRANSACTIONS)
    return duplicate_sales.unionByName(
        quality.find_duplicate_ids(landing.audits(), AUDITS)
    )


def shop_feed_freshness(
    spark: SparkSession, data_dir: str, late_after_hours: int = quality.LATE_AFTER_HOURS
) -> DataFrame:
    """Measure how far each shop's data lags the latest date across the estate."""
    landing = LandingReader(spark, data_dir)
    return quality.compute_feed_freshness(
        landing.shops(), landing.transactions(), late_after_hours
    )


def shop_feed_gaps(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find date ranges for which a shop sent no transactions."""
    return quality.find_feed_gaps(
        LandingReader(spark, data_dir).transactions(), min_days
    )


def approx_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upload delays per shop, to decide how long a refresh should wait for late data."""
    return sketches.estimate_feed_delays(LandingReader(spark, data_dir).transactions())


def contradictory_check_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cashiers whose two ID-check fields contradict each other."""
    return quality.find_contradictory_logs(
        LandingReader(spark, data_dir).transactions()
    )
