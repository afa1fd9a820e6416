"""Reports for managers: cashier priorities, training needs and flag changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tillwatch import labels
from tillwatch.functions.rates import wilson_interval
from tillwatch.operators import signals
from tillwatch.operators.joins import salted_join
from tillwatch.operators.tallies import CASHIER_KEYS, all_not_null, aggregate_sales
from tillwatch.storage.scratch import materialise

COMPARED_SIGNALS = (
    "check_rate_flag",
    "pass_rate_flag",
    "failed_categories",
    "flagged_categories",
)


def compute_shop_training_needs(scorecard: DataFrame, flags: DataFrame) -> DataFrame:
    """Add counts of flagged cashiers, per signal and overall, to the shop scorecard."""
    per_shop = (
        _with_signal_count(flags)
        .groupBy("store_number")
        .agg(
            *signals.flag_count_aggs(),
            count_if(col("signals") > 0).alias("flagged_users"),
        )
    )
    count_cols = per_shop.drop("store_number").columns
    return scorecard.join(per_shop, "store_number", "left").fillna(0, count_cols)


def build_priority_list(flags: DataFrame, per_shop: int = 5) -> DataFrame:
    """Return each shop's top flagged cashiers, by signal count, then recent failure, then volume.

    Spark applies the limit within each task before the shuffle, so a large shop is not a bottleneck.
    """
    priority_window = Window.partitionBy("store_number").orderBy(
        desc("signals"),
        desc("has_recent_test_purchase_fail"),
        desc("total_transactions"),
        "user_id",
    )
    return (
        _with_signal_count(flags)
        .filter(all_not_null(*CASHIER_KEYS) & (col("signals") > 0))
        .select(
            "store_number",
            row_number().over(priority_window).alias("priority"),
            "user_id",
            "signals",
            "has_recent_test_purchase_fail",
            "total_transactions",
        )
        .filter(col("priority") <= per_shop)
    )


def find_category_issue_pairs(category_flags: DataFrame) -> DataFrame:
    """Find pairs of categories that the same cashiers under-check, with their ``lift``.

    Pairs are never generated per cashier. Cashiers with identical flags are first aggregated into
    one weighted profile. Only pairs that are both low in at least one profile, each of which
    becomes an output row, are then looked up in the profiles.
    """
    flag_sets = materialise(_count_category_flag_sets(category_flags))
    left, right = (
        flag_sets.withColumnsRenamed(
            {"category": f"category_{side}", "low": f"{side}_is_low"}
        )
        for side in "ab"
    )
    pair_keys = ["category_a", "category_b"]
    profile_keys = ["profile", "weight"]
    low_pairs = (
        left.filter("a_is_low")
        .join(right.filter("b_is_low"), profile_keys)
        .filter(col("category_a") < col("category_b"))
        .select(*pair_keys)
        .distinct()
    )
    weight = col("weight")
    a_is_low = col("a_is_low")
    b_is_low = col("b_is_low")
    marginal_product = col("low_a").cast("double") * col("low_b")
    return (
        salted_join(left, low_pairs, ["category_a"], "inner")
        .join(right, [*profile_keys, "category_b"])
        .groupBy(*pair_keys)
        .agg(
            F.sum(weight).alias("cashiers"),
            F.sum(when(a_is_low, weight)).alias("low_a"),
            F.sum(when(b_is_low, weight)).alias("low_b"),
            F.sum(when(a_is_low & b_is_low, weight)).alias("low_both"),
        )
        .withColumn(
            "lift", col("low_both").cast("double") * col("cashiers") / marginal_product
        )
    )


def find_refusal_hotspots(transactions: DataFrame) -> DataFrame:
    """Compare the ID check refusal rate per shop and category with the estate-wide rate.

    A ``hotspot`` has its entire 95% confidence interval above the estate's rate for the category.
    More under-age customers attempt purchases there, so a missed check is more likely to result in
    an illegal sale.
    """
    keys = ("store_number", "category")
    checks = col("outcomes")
    refusals = col("outcomes") - col("passes")
    window = Window.partitionBy("category")
    return (
        aggregate_sales(transactions.filter(all_not_null(*keys)), *keys)
        .filter(checks > 0)
        .select(
            *keys,
            checks.alias("judged_checks"),
            refusals.alias("refusals"),
            (refusals / checks).alias("refusal_rate"),
            wilson_interval(refusals, checks)[0].alias("rate_low"),
            (F.sum(refusals).over(window) / F.sum(checks).over(window)).alias(
                "estate_rate"
            ),
        )
        .withColumn("hotspot", col("rate_low") > col("estate_rate"))
    )


def diff_flags(old_flags: DataFrame, new_flags: DataFrame) -> DataFrame:
    """Return one row per identified cashier and signal that differs between two flag versions."""
    old, new = (
        flags.filter(all_not_null(*CASHIER_KEYS)).select(
            *CASHIER_KEYS, struct(*COMPARED_SIGNALS).alias(side)
        )
        for side, flags in (("old", old_flags), ("new", new_flags))
    )
    comparisons = [
        struct(
            lit(name).alias("signal"),
            col("old")[name].alias("old_value"),
            col("new")[name].alias("new_value"),
        )
        for name in COMPARED_SIGNALS
    ]
    return (
        old.join(new, list(CASHIER_KEYS), "full")
        .select(*CASHIER_KEYS, inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def _with_signal_count(flags: DataFrame) -> DataFrame:
    conditions = signals.signal_conditions().values()
    return flags.withColumn(
        "signals", sum(condition.cast("int") for condition in conditions)
    )


def _count_category_flag_sets(category_flags: DataFrame) -> DataFrame:
    """Count cashiers per distinct set of category flags, with one row per set and category."""
    label = col("category_check_rate_flag")
    category_flag = struct("category", (label == labels.BELOW_BASELINE).alias("low"))
    return (
        category_flags.filter(all_not_null("category") & (label != labels.UNSCORED))
        .groupBy(*CASHIER_KEYS)
        .agg(sort_array(collect_list(category_flag)).alias("verdicts"))
        .filter(size("verdicts") > 1)
        .groupBy("verdicts")
        .agg(count("*").alias("weight"))
        .withColumn("profile", sha2(to_json("verdicts"), 256))
        .select("profile", "weight", inline("verdicts"))
    )
