"""Select cashiers to audit, by stratified sampling or risk-based allocation of a visit budget."""

import heapq
from bisect import bisect_left
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, least, lit, struct, xxhash64

from tillwatch.operators.shops import filter_to_listed_shops
from tillwatch.operators.signals import is_recent
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    CASHIER_CATEGORY_KEYS,
    get_latest_date,
)
from tillwatch.storage.scratch import materialise
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def get_active_sellers(
    transactions: DataFrame,
    shops: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per cashier and category with recent sales, limited to listed shops."""
    recent = is_recent("transaction_date", get_latest_date(transactions), thresholds)
    sellers = (
        transactions.filter(recent).select(*CASHIER_CATEGORY_KEYS).dropna().distinct()
    )
    return filter_to_listed_shops(sellers, shops)


def draw_stratified_sample(
    sellers: DataFrame, per_stratum: int = 2, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``per_stratum`` rows of ``get_active_sellers`` per shop and category.

    Ordering by a hash instead of a random number keeps the sample deterministic regardless of row
    order or task retries. Each task keeps only its top-ranked candidates before the shuffle.
    """
    sellers = materialise(sellers)
    stratum_keys = ["store_number", "category"]
    sample_hash = xxhash64(lit(seed), *CASHIER_CATEGORY_KEYS)
    row_number = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(sample_hash, "user_id")
    )
    sampled = sellers.withColumn("slot", row_number).filter(col("slot") <= per_stratum)
    stratum_sizes = sellers.groupBy(*stratum_keys).agg(count("*").alias("candidates"))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "slot", "user_id", "candidates"
    )


def build_visit_plan(risks: DataFrame, budget: int) -> DataFrame:
    """Allocate ``budget`` visits, at most one per cashier, using each seller's ``fail_probability``.

    Visits are allocated to shops round-robin, prioritising higher-risk cashiers in the last round.
    Categories are then assigned round-robin, regardless of audit history: each gets its
    highest-risk seller at a shop with remaining quota.

    Spark filters the sellers to at most ``budget`` candidates per category. If there are more
    categories than visits, those with the most sellers take priority.

    Columns:
        store_number, visit, user_id: The shop, its visit sequence number and the user to audit.
        cashier_risk: The cashier's mean failure probability across the categories they sell.
        category, fail_probability: The category to test and the cashier's probability of failing it.
    """
    risks = materialise(risks)
    # Average as decimal so that near ties sort deterministically across runs.
    mean_risk = avg(col("fail_probability").cast("decimal(12, 10)")).cast("double")
    riskiest_category = F.max(struct("fail_probability", "category")).alias("weakest")
    cashiers = materialise(
        risks.groupBy(*CASHIER_KEYS).agg(
            mean_risk.alias("cashier_risk"), riskiest_category
        )
    )
    visits_per_shop = _compute_visits_per_shop(cashiers, budget)

    def select_top_per_shop(
        df: DataFrame, risk_col: str, *partition_cols: str
    ) -> DataFrame:
        risk_window = Window.partitionBy("store_number", *partition_cols).orderBy(
            desc(risk_col), "user_id"
        )
        ranked = df.withColumn("place", F.row_number().over(risk_window))
        return ranked.filter(col("place") <= visits_per_shop)

    allocation_order = ("place", desc("cashier_risk"), "store_number")
    top_cashiers = materialise(
        select_top_per_shop(cashiers, "cashier_risk")
        .orderBy(*allocation_order)
        .limit(budget)
    )
    quotas = top_cashiers.groupBy("store_number").count()
    top_categories = (
        risks.groupBy("category")
        .count()
        .orderBy(desc("count"), "category")
        .limit(budget)
    )
    columns = [*CASHIER_KEYS, "cashier_risk", "category", "fail_probability"]
    candidates = (
        select_top_per_shop(
            risks.join(top_categories, "category", "left_semi"),
            "fail_probability",
            "category",
        )
        .join(quotas, "store_number")
        .filter(col("place") <= col("count"))
        .join(cashiers, list(CASHIER_KEYS))
        .select(*columns)
        # Include the cashiers that determined each shop's quota, so it can always be filled.
        .union(top_cashiers.select("*", "weakest.*").select(*columns))
    )
    visits = _allocate_round_robin(
        candidates.distinct().collect(), dict(quotas.collect())
    )
    schema = (
        "store_number string, visit int, user_id string,"
        " cashier_risk double, category string, fail_probability double"
    )
    return risks.sparkSession.createDataFrame(visits, schema)


def _allocate_round_robin(candidates: list[Row], quotas: dict[str, int]) -> list[tuple]:
    """Assign each visit to the category with the fewest so far, breaking ties by fewest candidates."""
    sellers_by_category = defaultdict(list)
    for seller in sorted(candidates, key=lambda row: (row.fail_probability, row)):
        sellers_by_category[seller.category].append(seller)
    category_heap = sorted(
        (0, len(sellers), category) for category, sellers in sellers_by_category.items()
    )
    visit_counts, visits = Counter(), {}
    while category_heap:
        num_visits, num_candidates, category = heapq.heappop(category_heap)
        while sellers_by_category[category]:
            store, user, *details = sellers_by_category[category].pop()
            if visit_counts[store] < quotas[store] and (store, user) not in visits:
                visit_counts[store] += 1
                visits[store, user] = (store, visit_counts[store], user, *details)
                heapq.heappush(
                    category_heap, (num_visits + 1, num_candidates, category)
                )
                break
    return list(visits.values())


def _compute_visits_per_shop(cashiers: DataFrame, budget: int) -> int:
    """Find the smallest per-shop visit limit that exhausts the budget, given each shop's headcount."""
    shop_sizes = cashiers.groupBy("store_number").agg(
        least(count("*"), lit(budget)).alias("size")
    )
    shops_by_size = dict(shop_sizes.groupBy("size").count().collect())

    def count_total_visits(visits_per_shop: int) -> int:
        return sum(
            min(size, visits_per_shop) * num_shops
            for size, num_shops in shops_by_size.items()
        )

    return bisect_left(
        range(max(shops_by_size, default=0)), budget, key=count_total_visits
    )
