"""Tests for the training reports, using small datasets with hand-calculated expected values."""

from datetime import date

import pytest

from tests.compare import assert_same_rows, collect_by_key
from tests.records import make_audit, write_landing_folder, make_sales, make_shop
from tillwatch.labels import VERY_HIGH_CHECK_RATE, NORMAL, VERY_LOW_CHECK_RATE, UNSCORED
from tillwatch.reports import training


def make_seller_sales(
    user: str, low_categories: list, normal_categories: list, store: str = "1"
) -> list[dict]:
    """Build six sales per category: all checked in normal categories, none in low categories."""
    checks = dict.fromkeys(low_categories, 0) | dict.fromkeys(normal_categories, 6)
    return [
        row
        for c, n in checks.items()
        for row in make_sales(user, n, 6, category=c, store=store)
    ]


def test_category_issues_lists_low_category_once_per_shop(spark, tmp_path):
    rows = make_seller_sales("ann", ["wine", "Knives"], ["beer"]) + make_seller_sales(
        "ann", ["wine"], ["beer"], "2"
    )
    rows += (
        make_seller_sales("bo", [None], ["beer"])
        + make_seller_sales("cy", [], ["beer"])
        + make_sales("cy", 0, 5)
    )
    issues = training.category_issues(spark, write_landing_folder(tmp_path, rows))
    assert_same_rows(issues, [("ann", "Knives, wine, wine"), ("bo", None)])


def test_lift_counts_only_cashiers_scored_in_both_categories(spark, tmp_path):
    rows = make_seller_sales("both", ["a", "b"], ["c"]) + make_seller_sales(
        "one", ["a"], ["b"]
    )
    rows += make_seller_sales("neither", [], ["a", "b"]) + make_seller_sales(
        "sells no b", ["a"], ["c"]
    )
    pairs = training.category_issue_pairs(spark, write_landing_folder(tmp_path, rows))
    assert pairs.collect() == [("a", "b", 3, 2, 1, 1, 1.5)]


@pytest.fixture
def shop_dir(tmp_path) -> str:
    """Write data for six cashiers: two never check, three only fail an audit, one has no signal."""
    volumes = {"lax and failed": 15, "lax": 20, "busy": 3, "b": 2, "a": 2, "fine": 1}
    rows = [
        row for user, volume in volumes.items() for row in make_sales(user, 0, volume)
    ]
    audits = [make_audit(user) for user in ("lax and failed", "busy", "a", "b")]
    audits.append(make_audit("fine", store="2", passed="y"))
    return write_landing_folder(
        tmp_path, rows, audits, [make_shop(), make_shop(), make_shop("2")]
    )


def test_duplicate_shop_doubles_audit_count_but_not_cashier_count(spark, shop_dir):
    assert_same_rows(
        training.shop_training_needs(spark, shop_dir).drop(
            "shop_name", "region", "format"
        ),
        [("001", 8, 0.0, 2, 0, 4, 2, 6, 5), ("002", 1, 1.0, 0, 0, 0, 0, 0, 0)],
    )


def test_priority_is_ordered_by_signals_then_volume_then_user_id(spark, shop_dir):
    priorities = training.training_priority_list(spark, shop_dir, per_shop=4)
    expected = {1: ("lax and failed", 3), 2: ("lax", 2), 3: ("busy", 1), 4: ("a", 1)}
    assert collect_by_key(priorities, "priority", "user_id", "signals") == expected


def test_rate_normal_for_estate_can_be_outlier_in_peer_group(spark, tmp_path):
    checks = {"a": ("1", 2), "b": ("1", 4), "c": ("2", 6), "d": ("2", 8)}
    rows = [
        row
        for user, (s, n) in checks.items()
        for row in make_sales(user, n, 20, store=s)
    ]
    data_dir = write_landing_folder(
        tmp_path, rows, [], [make_shop("1"), make_shop("2", region="South")]
    )
    flags = training.peer_group_check_rate_flags(spark, data_dir)
    assert_same_rows(
        flags.select(
            "user_id", "low_cutoff", "high_cutoff", "peer_flag", "estate_flag"
        ),
        [
            ("a", 0.105, 0.185, VERY_LOW_CHECK_RATE, VERY_LOW_CHECK_RATE),
            ("b", 0.105, 0.185, VERY_HIGH_CHECK_RATE, NORMAL),
            ("c", 0.305, 0.385, VERY_LOW_CHECK_RATE, NORMAL),
            ("d", 0.305, 0.385, VERY_HIGH_CHECK_RATE, VERY_HIGH_CHECK_RATE),
        ],
    )


def test_previous_flag_uses_previous_calendar_month(spark, tmp_path):
    volumes = {"2024-12-31": 11, "2025-01-01": 10, "2025-03-01": 11}
    rows = [
        row
        for day, volume in volumes.items()
        for row in make_sales(None, 0, volume, day=day)
    ]
    flags = training.monthly_check_rate_flags(
        spark, write_landing_folder(tmp_path, rows)
    )
    assert collect_by_key(flags, "month_start", "check_rate_flag", "previous_flag") == {
        date(2024, 12, 1): (VERY_LOW_CHECK_RATE, None),
        date(2025, 1, 1): (UNSCORED, VERY_LOW_CHECK_RATE),
        date(2025, 3, 1): (VERY_LOW_CHECK_RATE, None),
    }


def test_threshold_sensitivity_reports_cutoffs_and_flag_changes_per_scenario(
    spark, tmp_path
):
    # Six cashiers with 40 sales each and rates of 0.10, 0.15, ... 0.35.
    rows = [
        row for checks in range(4, 16, 2) for row in make_sales(str(checks), checks, 40)
    ]
    scenarios = training.threshold_sensitivity(
        spark, write_landing_folder(tmp_path, rows)
    ).collect()
    metrics = {row[:3]: row[3:] for row in scenarios}
    assert metrics[10, 5, 85] == pytest.approx((0.1125, 0.3125, 0, 1, 1, 4, 0))
    assert metrics[30, 20, 90] == pytest.approx((0.15, 0.325, 0, 2, 1, 3, 1))
    assert metrics[100, 5, 85] == pytest.approx((0.05, 0.5, 6, 0, 0, 0, 6))
