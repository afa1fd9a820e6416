"""Compute the four cashier training signals and combine them into a single flags table.

1. The cashier's ID check rate is unusually low or high compared with cashiers across all shops.
2. Their ID check pass rate is implausibly low or high, which suggests incorrect logging.
3. They recently failed an audit.
4. Their check rate for a category is far below their overall check rate.

A cashier is a store and user pair. Labels are always computed from unrounded rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    flatten,
    greatest,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from tillwatch import labels
from tillwatch.functions.clock import days_between
from tillwatch.functions.lists import sorted_array_join
from tillwatch.functions.rates import round_rate
from tillwatch.operators.joins import null_safe_join
from tillwatch.operators.percentiles import compute_rate_percentiles
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    CASHIER_CATEGORY_KEYS,
    SALES_COUNTS_SCHEMA,
    check_pass_rate,
    check_rate,
    merge_count_aggs,
    get_latest_date,
    all_not_null,
    repartition_for_exchange_reuse,
    aggregate_sales,
)
from tillwatch.session import tasks_sized_for
from tillwatch.storage.scratch import materialise
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

PROFILE_SCHEMA = f"store_number string, user_id string, {SALES_COUNTS_SCHEMA}, flagged_categories string"
FLAGS_SCHEMA = (
    "store_number string, user_id string,"
    " total_transactions bigint, check_complete_rate double, check_rate_flag string,"
    " checks_completed bigint, check_pass_rate double, pass_rate_flag string,"
    " has_recent_test_purchase_fail boolean, failed_categories string,"
    " has_category_check_issue boolean, flagged_categories string"
)


def compute_check_rate_stats(
    cashier_counts: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute each cashier's transaction count and ID check rate."""
    return cashier_counts.select(
        *passthrough_cols,
        *CASHIER_KEYS,
        col("transactions").alias("total_transactions"),
        check_rate().alias("check_complete_rate"),
    )


def is_eligible_for_cutoffs(thresholds: Thresholds) -> Column:
    """True for ``compute_check_rate_stats`` rows with enough sales to include in the percentiles."""
    return col("total_transactions") >= thresholds.min_transactions


def clamp_cutoffs(
    low: Column, high: Column, thresholds: Thresholds
) -> dict[str, Column]:
    """Clamp the low and high percentiles to the floor and ceiling, which also replace nulls."""
    return {
        "low_cutoff": greatest(low, lit(thresholds.low_floor)),
        "high_cutoff": least(high, lit(thresholds.high_ceiling)),
    }


def compute_check_rate_bounds(
    stats: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the low and high cutoffs for signal 1: one row overall, or one per ``by`` group."""
    percentiles = compute_rate_percentiles(
        stats.filter(is_eligible_for_cutoffs(thresholds)),
        "check_complete_rate",
        {"low": thresholds.low_percentile, "high": thresholds.high_percentile},
        by,
    )
    cutoffs = clamp_cutoffs(col("low"), col("high"), thresholds)
    return percentiles.withColumns(cutoffs).select(*by, *cutoffs)


def check_rate_label(
    low: Column, high: Column, min_transactions: Column | int
) -> Column:
    """Label a ``compute_check_rate_stats`` row (signal 1). Low takes precedence if cutoffs cross."""
    rate = col("check_complete_rate")
    return (
        when(col("total_transactions") <= min_transactions, labels.UNSCORED)
        .when(rate <= low, labels.VERY_LOW_CHECK_RATE)
        .when(rate >= high, labels.VERY_HIGH_CHECK_RATE)
        .otherwise(labels.NORMAL)
    )


def add_check_rate_flags(
    stats: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the signal 1 label and its cutoffs, computed globally or per ``by`` group."""
    bounds = compute_check_rate_bounds(stats, thresholds, by).select(
        *by, struct("low_cutoff", "high_cutoff").alias("bounds")
    )
    if by:
        with_bounds = null_safe_join(stats, materialise(bounds), by, "left")
    else:
        with_bounds = stats.withColumn("bounds", bounds.scalar())
    # Groups with no eligible cashiers have null bounds and fall back to the floor and ceiling.
    cutoffs = clamp_cutoffs(
        col("bounds.low_cutoff"), col("bounds.high_cutoff"), thresholds
    )
    label = check_rate_label(
        col("low_cutoff"), col("high_cutoff"), thresholds.min_transactions
    )
    return (
        with_bounds.withColumns(cutoffs)
        .withColumn("check_rate_flag", label)
        .drop("bounds")
    )


def compute_pass_rate_stats(cashier_counts: DataFrame) -> DataFrame:
    """Compute the completed check count and pass rate for cashiers with at least one check."""
    return cashier_counts.filter(col("checks") > 0).select(
        *CASHIER_KEYS,
        col("checks").alias("checks_completed"),
        check_pass_rate().alias("check_pass_rate"),
    )


def pass_rate_label(thresholds: Thresholds) -> Column:
    """Label a ``compute_pass_rate_stats`` row (signal 2). The high label needs a larger sample."""
    checks = col("checks_completed")
    rate = col("check_pass_rate")
    is_high = (rate >= thresholds.high_pass_rate) & (
        checks >= thresholds.min_checks_for_high
    )
    return (
        when(checks <= thresholds.min_checks, labels.UNSCORED)
        .when(rate < thresholds.low_pass_rate, labels.LOW_PASS_RATE)
        .when(is_high, labels.HIGH_PASS_RATE)
        .otherwise(labels.NORMAL)
    )


def add_pass_rate_flags(
    stats: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the signal 2 label and its two fixed thresholds to ``compute_pass_rate_stats`` output."""
    return stats.withColumns(
        {
            "low_pass_rate": lit(float(thresholds.low_pass_rate)),
            "high_pass_rate": lit(float(thresholds.high_pass_rate)),
            "pass_rate_flag": pass_rate_label(thresholds),
        }
    )


def is_recent(date_col: str, as_of_date: Column, thresholds: Thresholds) -> Column:
    """True for dates on or after the start of the lookback window, with no upper bound."""
    return col(date_col) >= date_sub(as_of_date, thresholds.lookback_days)


def get_recent_audit_fails(
    audits: DataFrame, as_of_date: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return recent failed audits (signal 3) with their age in days, negative if future-dated."""
    failed = audits.filter(~col("test_purchase_pass"))
    return failed.filter(
        is_recent("test_purchase_date", as_of_date, thresholds)
    ).select(
        *CASHIER_KEYS,
        "test_purchase_id",
        "test_purchase_date",
        "category",
        days_between("test_purchase_date", as_of_date).alias("days_since_fail"),
    )


def count_audit_fails(audits: DataFrame) -> DataFrame:
    """Count failed audits (``fails``) per user, category and date, the grain the flags require."""
    failed = audits.filter(~col("test_purchase_pass"))
    keys = ("user_id", "category", "test_purchase_date")
    return failed.groupBy(*keys).agg(count("*").alias("fails"))


def collect_recent_fails(
    fail_counts: DataFrame,
    as_of_date: Column,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Collect the sorted categories of each user's recent failed audits, one entry per failure.

    Repeated categories are shuffled as daily counts and only expanded in the result.
    """
    category_count = when(all_not_null("category"), struct("category", "fails"))
    expanded = transform(
        collect_list(category_count),
        lambda item: array_repeat(item.category, item.fails.cast("int")),
    )
    return (
        fail_counts.filter(is_recent("test_purchase_date", as_of_date, thresholds))
        .groupBy(*by, "user_id")
        .agg(sorted_array_join(flatten(expanded)).alias("failed_categories"))
    )


def compute_category_stats(category_counts: DataFrame) -> DataFrame:
    """Compute per-category and overall (baseline) check rates for cashiers with non-null keys."""
    stat_columns = _category_stat_columns()
    valid_counts = category_counts.filter(all_not_null(*CASHIER_KEYS))
    return valid_counts.withColumns(stat_columns).select(
        *CASHIER_CATEGORY_KEYS, *stat_columns
    )


def _category_stat_columns(*by: str) -> dict[str, Column]:
    cashier_window = Window.partitionBy(*by, "user_id", "store_number")
    checks = F.sum("checks").over(cashier_window)
    known = F.sum("known").over(cashier_window)
    return {
        "category_transactions": col("transactions"),
        "category_check_rate": check_rate(),
        "baseline_check_rate": try_divide(checks, known),
    }


def add_category_flags(
    stats: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the signal 4 label and gap (baseline minus rate) to ``compute_category_stats`` output."""
    volume = col("category_transactions")
    rate = col("category_check_rate")
    gap = col("baseline_check_rate") - rate
    at_floor = rate <= thresholds.category_floor
    breaches_floor = at_floor & (volume >= thresholds.min_transactions_for_floor)
    label = (
        when(volume <= thresholds.min_category_transactions, labels.UNSCORED)
        .when((gap >= thresholds.category_gap) | breaches_floor, labels.BELOW_BASELINE)
        .when(gap <= -thresholds.category_gap, labels.ABOVE_BASELINE)
        .otherwise(labels.NORMAL)
    )
    return stats.withColumns(
        {"gap_vs_baseline": round_rate(gap), "category_check_rate_flag": label}
    )


def collect_category_issues(flags: DataFrame) -> DataFrame:
    """Collect each user's sorted below-baseline categories, one entry per shop and category."""
    below_baseline = flags.filter(
        col("category_check_rate_flag") == labels.BELOW_BASELINE
    )
    categories = sorted_array_join(collect_list("category"))
    return below_baseline.groupBy("user_id").agg(categories.alias("flagged_categories"))


def build_cashier_profiles(
    category_counts: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the sales input for the flags: cashier counts plus user-level category issues.

    A user has one row per shop and category regardless of sales volume, so partitioning by user
    avoids skew. The baselines, category lists and totals all reuse that single shuffle. Each
    ``by`` group is aggregated separately.
    """
    user_keys = [*by, "user_id"]
    stats = repartition_for_exchange_reuse(category_counts, *user_keys).withColumns(
        _category_stat_columns(*by)
    )
    is_issue = all_not_null(*CASHIER_KEYS) & (
        col("category_check_rate_flag") == labels.BELOW_BASELINE
    )
    user_issues = flatten(collect_list("issues").over(Window.partitionBy(*user_keys)))
    return (
        add_category_flags(stats, thresholds)
        .groupBy(*user_keys, "store_number")
        .agg(
            *merge_count_aggs(),
            collect_list(when(is_issue, col("category"))).alias("issues"),
        )
        .withColumn("flagged_categories", sorted_array_join(user_issues))
        .drop("issues")
    )


def materialise_profiles(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    path: str | None = None,
) -> DataFrame:
    """Build and materialise cashier profiles using a row count and one pass over the transactions.

    Input per task is capped because each task holds aggregation state for every cashier and
    category it reads. The profiles are written to ``path``, or to a scratch table by default.
    """
    with tasks_sized_for(transactions):
        profiles = build_cashier_profiles(
            aggregate_sales(transactions, *CASHIER_CATEGORY_KEYS), thresholds
        )
        return materialise(profiles, path)


def compute_flags_from_profiles(
    profiles: DataFrame,
    fail_counts: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
    as_of_date: Column | None = None,
) -> DataFrame:
    """Compute all four signals per cashier. Signals 3 and 4 apply to a user across all their shops.

    ``profiles`` should be materialised, as it is read for the cutoffs, the latest date and the
    output rows. Each ``by`` group is evaluated independently, and ``as_of_date`` may vary by group.
    """
    as_of_date = (
        get_latest_date(profiles, "last_date") if as_of_date is None else as_of_date
    )
    fails = collect_recent_fails(fail_counts, as_of_date, thresholds, by)
    # Checks with a null store or user are not attributed to any cashier.
    has_cashier_keys = all_not_null(*CASHIER_KEYS)
    pass_stats = {
        "checks_completed": when(has_cashier_keys, col("checks")).otherwise(0),
        "check_pass_rate": when(has_cashier_keys, check_pass_rate()),
    }
    passthrough_cols = [*by, *pass_stats, "flagged_categories"]
    return (
        add_check_rate_flags(
            compute_check_rate_stats(
                profiles.withColumns(pass_stats), *passthrough_cols
            ),
            thresholds,
            by,
        )
        .join(fails.withColumn("failed", lit(True)), [*by, "user_id"], "left")
        .select(
            *by,
            *CASHIER_KEYS,
            "total_transactions",
            round_rate(col("check_complete_rate")).alias("check_complete_rate"),
            "check_rate_flag",
            "checks_completed",
            round_rate(col("check_pass_rate")).alias("check_pass_rate"),
            pass_rate_label(thresholds).alias("pass_rate_flag"),
            all_not_null("failed").alias("has_recent_test_purchase_fail"),
            "failed_categories",
            all_not_null("flagged_categories").alias("has_category_check_issue"),
            "flagged_categories",
        )
    )


def training_flags(
    transactions: DataFrame,
    audits: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute all four signals for every cashier in a single pass over the transactions."""
    profiles = materialise_profiles(transactions, thresholds)
    return compute_flags_from_profiles(profiles, count_audit_fails(audits), thresholds)


def signal_conditions() -> dict[str, Column]:
    """Return each signal's predicate on ``training_flags`` rows, keyed by count column."""
    check_flag = col("check_rate_flag")
    pass_flag = col("pass_rate_flag")
    return {
        "check_rate_flags": check_flag.isin(
            labels.VERY_LOW_CHECK_RATE, labels.VERY_HIGH_CHECK_RATE
        ),
        "pass_rate_flags": pass_flag.isin(labels.LOW_PASS_RATE, labels.HIGH_PASS_RATE),
        "recent_fail_flags": col("has_recent_test_purchase_fail"),
        "category_check_flags": col("has_category_check_issue"),
    }


def flag_count_aggs() -> list[Column]:
    """Return aggregates counting ``training_flags`` rows per signal, then in total."""
    counts = [
        count_if(condition).alias(name)
        for name, condition in signal_conditions().items()
    ]
    return [*counts, count("*").alias("total_users")]


def summarise_flags(flags: DataFrame) -> DataFrame:
    """Return a single row with the number of cashiers flagged by each signal."""
    return flags.agg(*flag_count_aggs())
