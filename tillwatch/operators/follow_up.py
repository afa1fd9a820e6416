"""Audit follow-up: coverage, reconciliation with till records, and outcomes after a failure.

A shared login can account for a large share of all sales and all audits, so nothing here joins a
cashier's audits to their sales many-to-many. Both sides are aggregated to one row per day or
second, unioned into one timeline, and evaluated with window functions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    last,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillwatch.functions import clock
from tillwatch.operators.joins import salted_join
from tillwatch.operators.signals import is_recent
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    CASHIER_CATEGORY_KEYS,
    get_latest_date,
    all_not_null,
    aggregate_sales,
    filter_not_null,
)
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def find_coverage_gaps(
    transactions: DataFrame,
    audits: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find cashiers that signal 3 cannot flag: recent sales but no recent audit at any shop."""
    today = get_latest_date(transactions)
    recent_sales = transactions.filter(is_recent("transaction_date", today, thresholds))
    last_audits = audits.groupBy("user_id").agg(
        F.max("test_purchase_date").alias("last_audit_date")
    )
    return (
        aggregate_sales(recent_sales.filter(all_not_null(*CASHIER_KEYS)), *CASHIER_KEYS)
        .join(last_audits, "user_id", "left")
        .filter(
            ~(
                all_not_null("last_audit_date")
                & is_recent("last_audit_date", today, thresholds)
            )
        )
        .select(
            *CASHIER_KEYS,
            col("transactions").alias("recent_transactions"),
            col("last_date").alias("last_transaction_date"),
            "last_audit_date",
            clock.days_between("last_audit_date", today).alias("days_since_audit"),
        )
    )


def find_retests(audits: DataFrame) -> DataFrame:
    """Return the next audit date and its outcome for each day on which a user failed an audit."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    failed = col("fails") > 0
    retest_date = lead("day").over(user_window)
    return (
        audits.filter(
            all_not_null("user_id", "test_purchase_date", "test_purchase_pass")
        )
        .groupBy("user_id", col("test_purchase_date").alias("day"))
        .agg(count_if(~col("test_purchase_pass")).alias("fails"))
        .select(
            "user_id",
            col("day").alias("fail_date"),
            "fails",
            count_if(failed).over(user_window).alias("fail_number"),
            retest_date.alias("retest_date"),
            clock.days_between("day", retest_date).alias("days_to_retest"),
            lead(failed).over(user_window).alias("retest_failed"),
        )
        .filter(failed)
    )


def check_audit_attribution(transactions: DataFrame, audits: DataFrame) -> DataFrame:
    """Classify each audit by how well its user, shop and date match the till records."""
    keys = [*CASHIER_KEYS, "test_purchase_date"]
    audit_days = audits.filter(all_not_null(*keys)).select(
        *keys, lit(False).alias("is_sale")
    )
    sale_days = transactions.filter(all_not_null("user_id")).select(
        *CASHIER_KEYS,
        col("transaction_date").alias("test_purchase_date"),
        lit(True).alias("is_sale"),
    )
    worked = bool_or("worked")
    attribution = (
        when(col("worked"), "confirmed")
        .when(worked.over(Window.partitionBy("user_id", "store_number")), "other day")
        .when(worked.over(Window.partitionBy("user_id")), "other shop")
        .otherwise("unknown user")
    )
    attributions = (
        sale_days.unionByName(audit_days)
        .groupBy(*keys)
        .agg(
            bool_or("is_sale").alias("worked"),
            bool_or(~col("is_sale")).alias("claimed"),
        )
        .repartition("user_id")
        .withColumn("attribution", attribution)
        .filter("claimed")
        .select(*keys, "attribution")
    )
    return salted_join(audits, attributions, keys, "left").select(
        "test_purchase_id",
        *keys,
        "test_purchase_pass",
        coalesce("attribution", lit("incomplete")).alias("attribution"),
    )


def match_audits_to_sales(
    transactions: DataFrame, audits: DataFrame, tolerance_seconds: int = 600
) -> DataFrame:
    """Match each audit to the nearest sale for its cashier and category, and flag if they agree.

    Ties are broken by the earlier sale, then the smaller id, then the sale without an ID check.
    """
    sale = col("nearest")
    nearest_sales = _find_nearest_sales(transactions, audits, tolerance_seconds)
    join_keys = [*CASHIER_CATEGORY_KEYS, "test_purchase_datetime"]
    return salted_join(audits, nearest_sales, join_keys, "left").select(
        "test_purchase_id",
        *CASHIER_KEYS,
        "test_purchase_datetime",
        "test_purchase_pass",
        sale.transaction_id.alias("transaction_id"),
        sale.id_check_complete.alias("id_check_complete"),
        sale.offset_seconds.alias("offset_seconds"),
        (sale.id_check_complete == col("test_purchase_pass")).alias("log_agrees"),
    )


def _find_nearest_sales(
    transactions: DataFrame, audits: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Find the ``nearest`` sale within tolerance, if any, per cashier, category and audit time.

    Timelines are bucketed by hour, and each audit is replicated to every bucket that its tolerance
    range overlaps.
    """
    event_time = col("moment")
    tolerance = clock.seconds_interval(tolerance_seconds)
    bucket_keys = [*CASHIER_CATEGORY_KEYS, "hour"]
    hour_buckets = sequence(
        clock.time_bucket(event_time - tolerance, clock.SECONDS_PER_HOUR),
        clock.time_bucket(event_time + tolerance, clock.SECONDS_PER_HOUR),
    )
    audit_times = (
        audits.select(
            *CASHIER_CATEGORY_KEYS, col("test_purchase_datetime").alias("moment")
        )
        .dropna()
        .distinct()
        .withColumn("hour", explode(hour_buckets))
    )

    sale_id = col("transaction_id")
    checked = col("id_check_complete")
    nulls_last_key = struct(
        sale_id.isNull(), sale_id, checked.isNull(), checked, event_time
    )
    timed_sales = filter_not_null(
        transactions.withColumnRenamed("transaction_datetime", "moment"), "moment"
    )
    timed_sales = timed_sales.withColumn(
        "hour", clock.time_bucket(event_time, clock.SECONDS_PER_HOUR)
    )
    # Few hours have an audit, so filter the sales to those hours before sorting.
    sales = (
        salted_join(
            timed_sales, audit_times.select(*bucket_keys), bucket_keys, "left_semi"
        )
        .groupBy(*bucket_keys, event_time)
        .agg(F.min(nulls_last_key).alias("sale"))
    )

    hour_window = Window.partitionBy(*bucket_keys)
    neighbours = [
        last("sale", ignorenulls=True).over(hour_window.orderBy(sort_order))
        for sort_order in (event_time.asc(), event_time.desc())
    ]
    offset = col("offset_seconds")
    distance_key = struct(
        F.abs(offset), offset, "near.transaction_id", "near.id_check_complete"
    )
    return (
        sales.unionByName(audit_times, allowMissingColumns=True)
        .withColumn("neighbours", array(*neighbours))
        .filter(col("sale").isNull())
        .withColumn("near", explode("neighbours"))
        .withColumn(
            "offset_seconds", clock.seconds_between(event_time, col("near.moment"))
        )
        .filter(F.abs(offset) <= tolerance_seconds)
        .groupBy(*CASHIER_CATEGORY_KEYS, event_time.alias("test_purchase_datetime"))
        .agg(F.min(distance_key).alias("nearest"))
    )


def build_daily_timeline(
    transactions: DataFrame, marked_days: DataFrame, *split_by: str
) -> DataFrame:
    """Aggregate sales per cashier and day, including ``marked_days`` that had no sales.

    ``marked_days`` has the cashier keys, ``day`` and the ``split_by`` columns. Cashiers without a
    marked day are excluded, and the ``marked`` column identifies the marked days.
    """
    keys = [*CASHIER_KEYS, *split_by]
    sales = filter_not_null(transactions, "transaction_date").select(
        *keys,
        col("transaction_date").alias("day"),
        "id_check_complete",
        lit(False).alias("marked"),
    )
    marker_rows = marked_days.select(*keys, "day", lit(True).alias("marked"))
    return (
        sales.unionByName(marker_rows, allowMissingColumns=True)
        .filter(all_not_null("day"))
        .groupBy(*keys, "day")
        .agg(
            bool_or("marked").alias("marked"),
            count_if(~col("marked")).alias("transactions"),
            count("id_check_complete").alias("known"),
            count_if("id_check_complete").alias("checks"),
        )
        .join(
            marked_days.select(*CASHIER_KEYS).distinct(),
            list(CASHIER_KEYS),
            "left_semi",
        )
    )


def compute_check_rate_around_fails(
    transactions: DataFrame, audits: DataFrame, days: int = 30
) -> DataFrame:
    """Compute a cashier's volume and check rate in the ``days`` before and after each fail date."""
    failed_audits = audits.filter(~col("test_purchase_pass"))
    fail_days = failed_audits.withColumnRenamed("test_purchase_date", "day")
    cashier_window = Window.partitionBy(*CASHIER_KEYS).orderBy(unix_date("day"))
    metrics = {}
    for period, (start, end) in {"before": (-days, -1), "after": (1, days)}.items():
        window = cashier_window.rangeBetween(start, end)
        volume, checks, known = (
            F.sum(c).over(window) for c in ("transactions", "checks", "known")
        )
        metrics[f"transactions_{period}"] = coalesce(volume, lit(0))
        metrics[f"check_rate_{period}"] = try_divide(checks, known)
    return (
        build_daily_timeline(transactions, fail_days)
        .withColumns(metrics)
        .filter("marked")
        .select(*CASHIER_KEYS, col("day").alias("fail_date"), *metrics)
    )
