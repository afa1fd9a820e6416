"""Variants of signals 1 and 2 using alternative peer groups, time periods and thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    struct,
    trunc,
    when,
)

from tillwatch import labels
from tillwatch.operators import signals
from tillwatch.operators.grids import build_parameter_grid
from tillwatch.operators.percentiles import compute_rate_percentiles
from tillwatch.operators.shops import deduplicate_shops
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    get_latest_date,
    all_not_null,
    aggregate_sales,
)
from tillwatch.storage.scratch import materialise
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def flag_pass_rate_blind_spots(
    stats: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute signal 2 with a separate label for cashiers with too few checks to be flagged high.

    ``would_be_high`` marks the unscored cashiers whose pass rate already meets the high threshold.
    """
    label = signals.pass_rate_label(thresholds)
    below_min_checks = col("checks_completed") < thresholds.min_checks_for_high
    is_unscored = (
        (label == labels.NORMAL) & below_min_checks & all_not_null("check_pass_rate")
    )
    return stats.withColumns(
        {
            "pass_rate_flag": when(
                is_unscored, labels.UNSCORED_FOR_HIGH_PASS
            ).otherwise(label),
            "would_be_high": is_unscored
            & (col("check_pass_rate") >= thresholds.high_pass_rate),
        }
    )


def compute_peer_group_flags(
    stats: DataFrame, shops: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute signal 1 per region and format for listed shops, alongside the estate-wide flag."""
    peer_keys = ["region", "format"]
    stats = materialise(stats)
    estate_bounds = (
        signals.compute_check_rate_bounds(stats, thresholds)
        .select(struct("*"))
        .scalar()
    )
    estate_flag = signals.check_rate_label(
        col("estate.low_cutoff"), col("estate.high_cutoff"), thresholds.min_transactions
    )
    enriched_stats = stats.join(deduplicate_shops(shops), "store_number")
    return (
        signals.add_check_rate_flags(enriched_stats, thresholds, peer_keys)
        .withColumn("estate", estate_bounds)
        .select(
            *CASHIER_KEYS,
            *peer_keys,
            "total_transactions",
            "check_complete_rate",
            "low_cutoff",
            "high_cutoff",
            col("check_rate_flag").alias("peer_flag"),
            estate_flag.alias("estate_flag"),
        )
    )


def monthly_flags(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute signal 1 per calendar month, alongside each cashier's flag for the previous month."""
    month = col("month_start")
    sales = transactions.withColumn("month_start", trunc("transaction_date", "month"))
    monthly_counts = aggregate_sales(sales, month, *CASHIER_KEYS)
    stats = materialise(
        signals.compute_check_rate_stats(monthly_counts, "month_start")
    ).filter(month.isNotNull())
    cashier_window = Window.partitionBy(*CASHIER_KEYS).orderBy(month)
    is_consecutive = lag(month).over(cashier_window) == add_months(month, -1)
    return signals.add_check_rate_flags(stats, thresholds, ["month_start"]).withColumn(
        "previous_flag",
        when(is_consecutive, lag("check_rate_flag").over(cashier_window)),
    )


def find_persistent_low_checkers(flags: DataFrame, min_months: int = 3) -> DataFrame:
    """Find very low check rates in ``monthly_flags`` lasting at least ``min_months`` consecutive months."""
    row_number = F.row_number().over(
        Window.partitionBy(*CASHIER_KEYS).orderBy("month_start")
    )
    return (
        flags.filter(
            all_not_null(*CASHIER_KEYS)
            & (col("check_rate_flag") == labels.VERY_LOW_CHECK_RATE)
        )
        # Gaps and islands: month minus row number is constant within a run, so it identifies the run.
        .withColumn("run", add_months("month_start", -row_number))
        .groupBy(*CASHIER_KEYS, "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").alias("run_months"),
            F.sum("total_transactions").alias("transactions"),
        )
        .filter(col("run_months") >= min_months)
        .withColumn(
            "ongoing", col("last_month") == get_latest_date(flags, "month_start")
        )
        .drop("run")
    )


def compute_threshold_sensitivity(
    stats: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_volumes: Sequence[int] = (10, 30, 100),
    low_percentiles: Sequence[int] = (5, 10, 20),
    high_percentiles: Sequence[int] = (85, 90, 95),
) -> DataFrame:
    """Count cashiers per signal 1 label for each combination of minimum volume and percentiles.

    ``changed`` counts labels that differ from the baseline, which uses the first value of each list.
    ``thresholds`` supplies the floor and ceiling used to clamp the cutoffs.
    """
    # Above the largest minimum only the rate matters, so cap volume and pre-aggregate to shrink the join.
    capped_volume = least("total_transactions", lit(max(min_volumes) + 1)).alias(
        "total_transactions"
    )
    rate_counts = materialise(
        stats.groupBy(capped_volume, "check_complete_rate").count()
    ).withColumn("min_tx", explode(lit(list(min_volumes))))
    param_grid = {
        "min_tx": min_volumes,
        "low_percentile": low_percentiles,
        "high_percentile": high_percentiles,
    }
    scenarios = materialise(
        _compute_scenario_cutoffs(rate_counts, param_grid, thresholds)
    )

    is_baseline = struct(*param_grid) == struct(
        *(lit(values[0]) for values in param_grid.values())
    )
    baseline = (
        scenarios.filter(is_baseline)
        .select(struct("low_cutoff", "high_cutoff"))
        .scalar()
    )
    baseline_label = signals.check_rate_label(
        baseline.low_cutoff, baseline.high_cutoff, min_volumes[0]
    )
    label = signals.check_rate_label(
        col("low_cutoff"), col("high_cutoff"), col("min_tx")
    )
    outcomes = {
        "unscored": label == labels.UNSCORED,
        "very_low": label == labels.VERY_LOW_CHECK_RATE,
        "very_high": label == labels.VERY_HIGH_CHECK_RATE,
        "normal": label == labels.NORMAL,
        "changed": label != baseline_label,
    }
    # Safe to broadcast: there is one scenario per parameter combination, regardless of data size.
    counts = (
        rate_counts.join(broadcast(scenarios), "min_tx")
        .groupBy(*param_grid)
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in outcomes.items()
            )
        )
    )
    return scenarios.join(counts, list(param_grid), "left").fillna(0, list(outcomes))


def _compute_scenario_cutoffs(
    rate_counts: DataFrame, param_grid: dict[str, Sequence[int]], thresholds: Thresholds
) -> DataFrame:
    """Return one row of clamped cutoffs per parameter combination in ``param_grid``."""
    percents = [*param_grid["low_percentile"], *param_grid["high_percentile"]]
    percentiles = compute_rate_percentiles(
        rate_counts.filter(col("total_transactions") >= col("min_tx")),
        "check_complete_rate",
        {f"p{percent}": percent / 100 for percent in percents},
        by=["min_tx"],
        weight="count",
    )

    def select_percentile(param: str) -> Column:
        return coalesce(
            *(when(col(param) == p, col(f"p{p}")) for p in param_grid[param])
        )

    low = select_percentile("low_percentile")
    high = select_percentile("high_percentile")
    cutoffs = signals.clamp_cutoffs(low, high, thresholds)
    scenarios = build_parameter_grid(rate_counts.sparkSession, **param_grid).join(
        percentiles, "min_tx", "left"
    )
    return scenarios.withColumns(cutoffs).select(*param_grid, *cutoffs)
