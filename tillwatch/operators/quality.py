"""Data quality checks for missing, duplicate, late or contradictory feed data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    lag,
    length,
    lit,
    when,
    xxhash64,
)

from tillwatch.functions import clock, parsing
from tillwatch.operators.grids import build_parameter_grid
from tillwatch.operators.joins import salted_join
from tillwatch.operators.shops import filter_to_unlisted_shops
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    get_latest_date,
    all_not_null,
    roll_up,
    aggregate_audits,
    sum_or_zero,
    filter_not_null,
)
from tillwatch.sources.feeds import Feed, FieldType
from tillwatch.storage.scratch import materialise

LATE_AFTER_HOURS = 48


def compute_load_counts(
    shops: DataFrame, sales_counts: DataFrame, audits: DataFrame
) -> DataFrame:
    """Compute five labelled row counts to reconcile with the source files.

    ``sales_counts`` must be aggregated at shop grain or finer.
    """
    per_store = roll_up(sales_counts, "store_number").join(
        _get_listed_stores(shops), "store_number", "left"
    )
    orphaned_sales = when(col("listed").isNull(), col("transactions"))
    # The aliases are the labels shown in the load report.
    counts = [
        shops.agg(count("*").alias("shop_dimensions")),
        per_store.agg(
            sum_or_zero("transactions").alias("transactions"),
            sum_or_zero("checks").alias("  -> check rows"),
            sum_or_zero(orphaned_sales).alias("  -> orphaned stores"),
        ),
        audits.agg(count("*").alias("test_purchases")),
    ]
    unpivoted = [df.unpivot([], None, "table_name", "row_count") for df in counts]
    return reduce(DataFrame.unionByName, unpivoted)


def find_orphaned_stores(
    shops: DataFrame, transactions: DataFrame, audits: DataFrame
) -> DataFrame:
    """Find unlisted store numbers with sales or audits. Null store numbers form one row."""
    sales = transactions.groupBy(*CASHIER_KEYS).agg(
        count("*").alias("transactions"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    activity = sales.unionByName(
        aggregate_audits(audits, "store_number"), allowMissingColumns=True
    )
    per_store = activity.groupBy("store_number").agg(
        sum_or_zero("transactions").alias("transactions"),
        sum_or_zero("test_purchases").alias("test_purchases"),
        count("user_id").alias("users"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return filter_to_unlisted_shops(per_store, shops)


def find_store_key_collisions(
    raw_shops: DataFrame, raw_transactions: DataFrame, raw_audits: DataFrame
) -> DataFrame:
    """Find all raw variants of store numbers that are truncated anywhere or listed repeatedly."""
    tables = {
        "shop_rows": raw_shops,
        "transactions": raw_transactions,
        "test_purchases": raw_audits,
    }
    raw_key = col("raw_store_number")
    raw_key_dfs = [
        df.select(
            col("store_number").alias("raw_store_number"), lit(name).alias("source")
        )
        for name, df in tables.items()
    ]
    window = Window.partitionBy("store_number")
    is_suspect = bool_or("truncated").over(window) | (
        F.sum("shop_rows").over(window) > 1
    )
    return (
        reduce(DataFrame.unionByName, raw_key_dfs)
        .filter(raw_key != "")
        .groupBy(raw_key)
        .agg(*(count_if(col("source") == name).alias(name) for name in tables))
        .withColumn("store_number", parsing.parse_store_number(raw_key))
        .withColumn("truncated", length(raw_key) > parsing.STORE_NUMBER_WIDTH)
        .withColumn("suspect", is_suspect)
        .filter("suspect")
        .select("store_number", raw_key, "truncated", *tables)
    )


def find_duplicate_ids(df: DataFrame, feed: Feed) -> DataFrame:
    """Find duplicate ids in a dated feed.

    One version means exact duplicates; multiple versions mean conflicting records. Duplicates are
    rare, so id hashes are counted first, and full rows are compared only where a hash repeats.
    """
    id_col = f"{feed.event}_id"
    hashed = df.filter(all_not_null(id_col)).withColumn("id_hash", xxhash64(id_col))
    duplicate_hashes = materialise(
        hashed.groupBy("id_hash").count().filter("count > 1").drop("count")
    )
    versions = (
        salted_join(hashed, duplicate_hashes, ["id_hash"], "left_semi")
        .groupBy(*feed.fields)
        .agg(
            count("*").alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return (
        versions.groupBy(col(id_col).alias("record_id"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
        .filter(col("row_count") > 1)
        .select(lit(feed.name).alias("table_name"), "*")
    )


def profile_columns(
    raw_df: DataFrame, table_name: str, fields: Mapping[str, FieldType]
) -> DataFrame:
    """Compute missing, unparseable and distinct counts and max length per text column in one scan.

    Values are counted first, so each distinct value is parsed only once.
    """
    column_name = col("column_name")
    value = col("value")
    value_count = col("count")
    profile = (
        raw_df.unpivot([], list(fields), "column_name", "value")
        .groupBy(column_name, parsing.parse_text(value).alias("value"))
        .count()
        .groupBy(column_name)
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(when(value.isNull(), value_count)).alias("missing"),
            F.sum(when(_is_unparseable(fields), value_count)).alias("unreadable"),
            count(value).alias("distinct_values"),
            F.max(length(value)).cast("long").alias("max_length"),
        )
    )
    all_columns = build_parameter_grid(raw_df.sparkSession, column_name=list(fields))
    full_profile = all_columns.join(profile, "column_name", "left").fillna(0)
    return full_profile.select(lit(table_name).alias("table_name"), "*")


def find_unparseable_values(
    raw_df: DataFrame, table_name: str, fields: Mapping[str, FieldType]
) -> DataFrame:
    """Find unparseable date, time and flag values, with a row count per value and shop."""
    validated_cols = [
        name for name, field_type in fields.items() if field_type.validated
    ]
    store_number = parsing.parse_store_number(col("store_number")).alias("store_number")
    return (
        raw_df.unpivot("store_number", validated_cols, "column_name", "value")
        .filter(_is_unparseable(fields))
        .groupBy(
            lit(table_name).alias("table_name"), "column_name", "value", store_number
        )
        .agg(count("*").alias("row_count"))
    )


def is_late_arrival(late_after_hours: int = LATE_AFTER_HOURS) -> Column:
    """Return true for a sale received more than ``late_after_hours`` after it was made."""
    delay = col("received_at") - col("transaction_datetime")
    return delay > clock.seconds_interval(late_after_hours * clock.SECONDS_PER_HOUR)


def compute_feed_freshness(
    shops: DataFrame, transactions: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Compute lag behind the estate's latest date, and late arrivals, per listed or trading shop."""
    per_store = materialise(
        transactions.groupBy("store_number").agg(
            F.max("transaction_date").alias("last_date"),
            count("*").alias("transactions"),
            count_if(is_late_arrival(late_after_hours)).alias("late_transactions"),
        )
    )
    return (
        per_store.join(_get_listed_stores(shops), "store_number", "full")
        .withColumn("today", get_latest_date(per_store, "last_date"))
        .filter(all_not_null("store_number"))
        .fillna({"listed": False, "transactions": 0, "late_transactions": 0})
        .select(
            "store_number",
            "listed",
            "today",
            "last_date",
            clock.days_between("last_date", "today").alias("days_behind"),
            "transactions",
            "late_transactions",
        )
    )


def find_feed_gaps(transactions: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` without a sale between two of a shop's trading days."""
    store_window = Window.partitionBy("store_number").orderBy("transaction_date")
    return (
        filter_not_null(
            transactions.filter(all_not_null("store_number")), "transaction_date"
        )
        .select("store_number", "transaction_date")
        .distinct()
        .select(
            "store_number",
            date_add(lag("transaction_date").over(store_window), 1).alias("gap_start"),
            date_sub("transaction_date", 1).alias("gap_end"),
        )
        .withColumn("missing_days", clock.days_between("gap_start", "gap_end") + 1)
        .filter(col("missing_days") >= min_days)
    )


def find_contradictory_logs(transactions: DataFrame) -> DataFrame:
    """Find cashiers whose ID check fields conflict or are null: direct evidence of mislogging."""
    checked = col("id_check_complete")
    has_outcome = all_not_null("id_check_passed")
    violations = {
        "outcome_without_check": ~checked & has_outcome,
        "check_without_outcome": checked & ~has_outcome,
        "check_unknown": checked.isNull(),
    }
    return (
        transactions.groupBy(*CASHIER_KEYS)
        .agg(
            count("*").alias("total_transactions"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .withColumn(
            "problem_rate", sum(map(col, violations)) / col("total_transactions")
        )
        .filter(col("problem_rate") > 0)
    )


def _is_unparseable(fields: Mapping[str, FieldType]) -> Column:
    """Return true if an unpivoted ``value`` cannot be parsed as the type of its ``column_name``."""
    column = col("column_name")
    value = col("value")
    return coalesce(
        *(
            when(column == name, field_type.unreadable(value))
            for name, field_type in fields.items()
        )
    )


def _get_listed_stores(shops: DataFrame) -> DataFrame:
    """Return the distinct store numbers in the shop list, with ``listed`` set to true."""
    return shops.select("store_number").distinct().withColumn("listed", lit(True))
