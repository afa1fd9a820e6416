"""Tests for the behaviour reports, using small datasets with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows, collect_by_key
from tests.records import make_audit, write_landing_folder, make_sale, make_sales
from tillwatch.reports import behaviour


def test_heatmap_shares_exclude_sales_without_time(spark, tmp_path):
    rows = [
        *make_sales("ann", 1, 2, time="12:59"),
        make_sale(checked=None),
        make_sale(time=None),
    ]
    rows.append(make_sale(day="2025-03-30", time="01:30", checked=None))
    assert_same_rows(
        behaviour.check_rate_heatmap(spark, write_landing_folder(tmp_path, rows)),
        [("001", 1, 12, 3, 0.5, 0.75), ("001", 7, 1, 1, None, 0.25)],
    )


def test_weekly_trend_compares_with_week_364_days_earlier(spark, tmp_path):
    rows = make_sales("ann", 1, 4, day="2024-07-07") + make_sales("ann", 1, 2)
    audits = [
        make_audit(passed="y"),
        make_audit(passed=None),
        make_audit(day="2025-06-29", category=None),
    ]
    assert_same_rows(
        behaviour.weekly_category_trend(
            spark, write_landing_folder(tmp_path, rows, audits)
        ),
        [
            (date(2024, 7, 1), "wine", 4, 0.25, 0, None, 0, None),
            (date(2025, 6, 23), None, 0, None, 1, 0.0, 0, None),
            (date(2025, 6, 30), "wine", 2, 0.5, 2, 0.5, 4, 0.25),
        ],
    )


def test_rolling_window_includes_27_days_back_but_not_28(spark, tmp_path):
    rows = make_sales("ann", 3, 3, day="2025-06-01") + [
        make_sale(day="2025-06-28"),
        make_sale(day="2025-06-29"),
    ]
    assert_same_rows(
        behaviour.rolling_check_rate(spark, write_landing_folder(tmp_path, rows)).drop(
            "store_number", "user_id"
        ),
        [
            (date(2025, 6, 1), 3, 3, 1.0, 1.0),
            (date(2025, 6, 28), 1, 4, 0.75, 0.75),
            (date(2025, 6, 29), 1, 2, 0.0, 0.6),
        ],
    )


def test_experience_is_bucketed_by_five_days_worked(spark, tmp_path):
    rows = [make_sale(day=f"2025-0{month}-01") for month in range(1, 6)]
    rows += make_sales("ann", 1, 2, store="2") + make_sales("bo", 3, 3, passed="n")
    assert_same_rows(
        behaviour.check_rate_by_experience(spark, write_landing_folder(tmp_path, rows)),
        [(1, 2, 8, 0.375, 0.0), (6, 1, 2, 0.5, 1.0)],
    )


def test_hotspot_requires_lower_bound_above_estate_rate(spark, tmp_path):
    outcomes = {"1": "nnnnnnnnyy", "2": "ny", "3": "y" * 33}
    rows = [
        make_sale(store=s, checked="y", passed=outcome)
        for s in outcomes
        for outcome in outcomes[s]
    ]
    hotspots = behaviour.refusal_hotspots(
        spark, write_landing_folder(tmp_path, [*rows, make_sale(passed="n")])
    )
    assert collect_by_key(
        hotspots, "store_number", "refusal_rate", "rate_low", "estate_rate"
    ) == {
        "001": pytest.approx((0.8, 0.4902, 0.2), abs=1e-4),
        "002": pytest.approx((0.5, 0.0945, 0.2), abs=1e-4),
        "003": pytest.approx((0.0, 0.0, 0.2), abs=1e-4),
    }
    assert collect_by_key(hotspots, "store_number", "hotspot") == {
        "001": True,
        "002": False,
        "003": False,
    }


def test_main_shop_tie_is_broken_by_lowest_store_number(spark, tmp_path):
    rows = (
        make_sales("ann", 1, 2, store="20")
        + make_sales("ann", 0, 2, store="3")
        + [make_sale(store="1")]
    )
    rows += [
        make_sale(store=None),
        make_sale("bo", store="7"),
        make_sale("bo", store="007"),
    ]
    users = behaviour.multi_shop_users(spark, write_landing_folder(tmp_path, rows))
    assert users.collect() == [("ann", 3, "001, 003, 020", "003", 5, 0.2)]


def test_concurrent_logins_require_same_clock_hour(spark, tmp_path):
    rows = [
        make_sale(time="12:00"),
        make_sale(time="12:30"),
        make_sale(store="2", time="12:59"),
    ]
    rows += [make_sale("bo", time="12:59"), make_sale("bo", store="2", time="13:00")]
    noon = datetime(2025, 6, 30, 12)
    logins = behaviour.concurrent_logins(spark, write_landing_folder(tmp_path, rows))
    assert logins.collect() == [("ann", 1, 2, 3, noon, noon)]
