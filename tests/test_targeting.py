"""Tests for the audit risk model, stratified audit sampling and risk-based visit planning."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_by_key, query_definition_rows
from tests.records import (
    make_audit,
    write_landing_folder,
    make_sale,
    make_sales,
    make_shop,
    make_typed_sales,
)
from tillwatch.learning import risk
from tillwatch.operators import targeting
from tillwatch.reports import audits, predictions
from tillwatch.sources.landing import LandingReader

ACTIVE_SELLERS_SQL = """
    SELECT DISTINCT store_number, category, user_id
    FROM latest_trading_date, cashier_sales SEMI JOIN shops USING (store_number)
    WHERE today - transaction_date <= 90 AND category IS NOT NULL
"""


def query_active_sellers(data_dir: str) -> set[tuple]:
    return set(
        query_definition_rows(
            data_dir, "cashier_sales, shops, latest_trading_date", ACTIVE_SELLERS_SQL
        )
    )


def area_under_curve(labelled_scores: list[tuple[bool, float]]) -> float:
    fail_scores, pass_scores = (
        [s for failed, s in labelled_scores if failed == label]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(fail_scores, pass_scores)).mean() + 1) / 2


def test_risk_model_outperforms_check_rate_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    query = """
        SELECT
            today - test_purchase_date < 90,
            coalesce((
                SELECT avg(id_check_complete::INT) FROM sales
                WHERE sales.store_number = audits.store_number AND sales.user_id = audits.user_id
                    AND transaction_date < test_purchase_date
            ), 0.2),
            test_purchase_id, store_number, user_id, test_purchase_date, category,
            NOT test_purchase_pass
        FROM audits, latest_trading_date
        WHERE store_number IS NOT NULL AND user_id IS NOT NULL
            AND test_purchase_date IS NOT NULL AND test_purchase_pass IS NOT NULL
    """
    rows = query_definition_rows(sample_dir, "audits, latest_trading_date", query)
    scores_df = predictions.audit_fail_risk(spark, sample_dir, output_dir=str(tmp_path))
    assert_same_rows(
        scores_df.drop("fail_probability"), [row[2:] for row in rows if row[0]]
    )

    model_scores = scores_df.select("failed", "fail_probability").collect()
    baseline_scores = [
        (failed, -rate) for is_holdout, rate, *_, failed in rows if is_holdout
    ]
    assert area_under_curve(model_scores) > area_under_curve(baseline_scores)
    training_fail_rate = np.mean(
        [failed for is_holdout, *_, failed in rows if not is_holdout]
    )
    assert np.mean([p for _, p in model_scores]) == pytest.approx(
        training_fail_rate, abs=0.05
    )

    model = PipelineModel.load(f"{tmp_path}/models/audit_fail_risk")
    sales_df = make_typed_sales(
        spark, make_sales("lax", 0, 60) + make_sales("careful", 25, 60)
    )
    sellers_df = sales_df.select("store_number", "user_id", "category").distinct()
    risk_by_user = collect_by_key(
        risk.score_sellers(model, sellers_df, sales_df), "user_id", "fail_probability"
    )
    assert risk_by_user["lax"] > 2 * risk_by_user["careful"]


def test_holdout_labels_do_not_leak_into_scores(spark, messy_dir):
    landing = LandingReader(spark, messy_dir)
    passed = col("test_purchase_pass")
    is_holdout = col("test_purchase_date") > date(2025, 3, 30)
    flipped_df = landing.audits().withColumn("test_purchase_pass", passed != is_holdout)
    _, scores_df = risk.score_latest_audits(landing.transactions(), landing.audits())
    _, rescored_df = risk.score_latest_audits(landing.transactions(), flipped_df)
    expected = scores_df.withColumn("failed", ~col("failed")).collect()
    assert_same_rows(rescored_df, expected, tolerance=1e-6)


def test_check_rate_features_use_only_sales_before_visit_date(spark):
    visit_df = spark.createDataFrame(
        [("001", "ann", None, date(2025, 6, 1))],
        "store_number string, user_id string, category string, day date",
    )
    prior_sales = make_sales("ann", 1, 8, day="2025-05-31", category=None)
    excluded_sales = [
        make_sale(day=d, checked="y", category=None)
        for d in ("2025-06-01", "2025-06-02", None)
    ]
    (features,) = risk.with_check_rate_features(
        visit_df, make_typed_sales(spark, prior_sales + excluded_sales)
    ).collect()
    assert (
        features
        == risk.with_check_rate_features(
            visit_df, make_typed_sales(spark, prior_sales)
        ).first()
    )
    assert features.overall_habit**2 == pytest.approx((1 + 0.4) / (8 + 2))


def test_scores_audits_without_training_data(spark, tmp_path):
    scores_df = predictions.audit_fail_risk(
        spark, write_landing_folder(tmp_path, [make_sale()], [make_audit("new")])
    )
    assert collect_by_key(scores_df, "user_id", "fail_probability") == {
        "new": pytest.approx(0.5)
    }


def test_sample_draws_distinct_sellers_from_every_stratum(spark, data_dir):
    sellers = query_active_sellers(data_dir)
    stratum_sizes = Counter(seller[:2] for seller in sellers)
    sample_df = audits.even_audit_sample(spark, data_dir)
    assert_same_rows(
        sample_df.drop("user_id"),
        [
            (*stratum, slot, size)
            for stratum, size in stratum_sizes.items()
            for slot in (1, 2)[:size]
        ],
    )
    sampled_sellers = sample_df.select("store_number", "category", "user_id").collect()
    assert len(set(sampled_sellers)) == len(sampled_sellers)
    assert set(sampled_sellers) <= sellers


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    sellers_df = spark.createDataFrame(
        [(str(store), user, "wine") for store in range(2000) for user in "abcde"],
        "store_number string, user_id string, category string",
    )
    sample = targeting.draw_stratified_sample(sellers_df, seed=1).collect()
    counts_by_user = Counter(row.user_id for row in sample)
    assert counts_by_user == pytest.approx(dict.fromkeys("abcde", 800), rel=0.1)
    assert_same_rows(
        targeting.draw_stratified_sample(sellers_df.repartition(3), seed=1), sample
    )
    assert set(targeting.draw_stratified_sample(sellers_df, seed=2).collect()) != set(
        sample
    )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(0, ""), (2, "ae"), (4, "abeg"), (6, "abcefg"), (99, "abcdefg")],
)
def test_visit_plan_covers_every_shop_before_repeat_visits(spark, budget, expected):
    shops = {
        "1": {"a": 0.9, "b": 0.8, "c": 0.7, "d": 0.6},
        "2": {"e": 0.3, "f": 0.2},
        "3": {"g": 0.1},
    }
    risks_df = spark.createDataFrame(
        [
            (store, user, "wine", p)
            for store, staff in shops.items()
            for user, p in staff.items()
        ],
        "store_number string, user_id string, category string, fail_probability double",
    )
    plan_df = targeting.build_visit_plan(risks_df, budget)
    assert collect_by_key(plan_df, "user_id", "category") == dict.fromkeys(
        expected, "wine"
    )


def test_visit_plan_allocates_budget_evenly_to_active_sellers(spark, sample_dir):
    sellers = query_active_sellers(sample_dir)
    plan = predictions.audit_visit_plan(spark, sample_dir, budget=90).collect()
    assert (
        len({(visit.store_number, visit.user_id) for visit in plan}) == len(plan) == 90
    )
    assert {
        (visit.store_number, visit.category, visit.user_id) for visit in plan
    } <= sellers
    shop_counts = Counter(visit.store_number for visit in plan)
    assert shop_counts.keys() == {store for store, _, _ in sellers}
    assert max(shop_counts.values()) <= 3
    category_counts = Counter(visit.category for visit in plan)
    assert max(category_counts.values()) <= 2 * len(plan) / len(category_counts)
    assert category_counts.keys() == {category for _, category, _ in sellers}
    top_categories = Counter(category for _, category, _ in sellers).most_common(7)
    assert (
        min(category_counts[name] for name, _ in top_categories)
        >= max(category_counts.values()) - 1
    )


def test_visit_plan_balances_categories_regardless_of_audit_history(spark, tmp_path):
    categories = ("wine", "knives", "fireworks")
    sales = [
        make_sale(f"{name} {n}", category=name)
        for name in categories
        for n in range(20)
    ]
    audit_rows = [make_audit("wine 0", passed="y")] * 200 + [
        make_audit("knives 0", category="knives")
    ]
    plan_df = predictions.audit_visit_plan(
        spark,
        write_landing_folder(tmp_path, sales, audit_rows, [make_shop()]),
        budget=45,
    )
    assert Counter(visit.category for visit in plan_df.collect()) == dict.fromkeys(
        categories, 15
    )
