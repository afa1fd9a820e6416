"""Tests for the audit reports using small inputs and hand-calculated expected values."""

from datetime import date

import pytest

from tests.compare import assert_same_rows, collect_by_key
from tests.records import (
    make_audit,
    write_landing_folder,
    make_sale,
    make_sales,
    make_shop,
)
from tillwatch.reports import audits


def make_audits(store: str, outcomes: str, **overrides) -> list[dict]:
    """Build one audit per outcome character: ``y`` (pass), ``n`` (fail) or ``?`` (missing)."""
    return [
        make_audit(store=store, passed=outcome.strip("?"), **overrides)
        for outcome in outcomes
    ]


def test_duplicate_shop_counts_twice_and_null_outcome_is_not_a_pass(spark, tmp_path):
    audit_rows = (
        make_audits("1", "yyn?") + make_audits("2", "y?") + make_audits("9", "y")
    )
    data_dir = write_landing_folder(
        tmp_path,
        [],
        audit_rows,
        [make_shop("1"), make_shop("2"), make_shop("002"), make_shop("3")],
    )
    scorecard_df = audits.shop_overall_performance(spark, data_dir)
    expected = {"001": (4, 0.5), "002": (4, 0.5)}
    assert (
        collect_by_key(scorecard_df, "store_number", "test_purchases", "pass_rate")
        == expected
    )


def test_categories_are_case_sensitive_and_nulls_group_together(spark, tmp_path):
    audit_rows = make_audits("1", "yn?y") + make_audits("1", "n", category="Wine")
    audit_rows += make_audits("", "y", category=None) + make_audits(
        None, "n", category=""
    )
    assert_same_rows(
        audits.pass_rate_by_category(
            spark, write_landing_folder(tmp_path, [], audit_rows)
        ),
        [("001", "wine", 4, 0.5), ("001", "Wine", 1, 0.0), (None, None, 2, 0.5)],
    )


def test_day_of_week_starts_on_monday_and_allows_null_time(spark, tmp_path):
    audit_rows = make_audits("1", "y?", day="2025-06-29") + make_audits(
        "1", "y", time=None
    )
    assert_same_rows(
        audits.pass_rate_by_day_of_week(
            spark,
            write_landing_folder(tmp_path, [], [*audit_rows, make_audit(day=None)]),
        ),
        [
            ("001", 7, "Sunday", 2, 0.5),
            ("001", 1, "Monday", 1, 1.0),
            ("001", None, None, 1, 0.0),
        ],
    )


def test_time_of_day_bands_include_their_entire_last_hour(spark, tmp_path):
    audit_rows = [
        make_audit(time=f"{hour:02}:00", passed="y") for hour in (8, 12, 17, 20, 23)
    ]
    audit_rows += [make_audit(time=f"{hour:02}:59:59") for hour in (7, 11, 16, 19, 22)]
    audit_rows += [make_audit(time=None), make_audit(day=None)]
    bands_df = audits.pass_rate_by_time_of_day(
        spark, write_landing_folder(tmp_path, [], audit_rows)
    )
    assert collect_by_key(
        bands_df, "time_of_day_band", "test_purchases", "pass_rate"
    ) == {
        "Morning (08-12)": (2, 0.5),
        "Afternoon (12-17)": (2, 0.5),
        "Early evening (17-20)": (2, 0.5),
        "Late evening (20-22)": (2, 0.5),
        "Outside typical window": (4, 0.25),
    }


def test_cube_distinguishes_null_region_from_all_regions_total(spark, tmp_path):
    shops = [make_shop("1", "Annex", "South"), make_shop("1", "Quayside", "North")]
    data_dir = write_landing_folder(
        tmp_path, [], make_audits("1", "yyy") + make_audits("9", "n"), shops
    )
    cube_df = audits.audit_pass_rate_cube(spark, data_dir)
    # The 24 grouping sets with region or format separate the two shops; the other 8 do not.
    assert cube_df.count() == 24 * 2 + 8
    assert_same_rows(
        cube_df.filter("grouped_by IN ('all', 'region,category')"),
        [
            ("all", None, None, None, None, None, 4, 0.75),
            ("region,category", "South", None, "wine", None, None, 3, 1.0),
            ("region,category", None, None, "wine", None, None, 1, 0.0),
        ],
    )


def test_tied_shops_share_a_rank_and_small_samples_have_wide_intervals(spark, tmp_path):
    outcomes = {"1": "yyyyyyyynn", "2": "yyyy?", "3": "nn", "4": "y", "9": "y"}
    audit_rows = [
        row for store in outcomes for row in make_audits(store, outcomes[store])
    ]
    shops = [
        make_shop("1"),
        make_shop("2"),
        make_shop("3"),
        make_shop("3"),
        make_shop("4", region=None),
    ]
    rankings_df = audits.shop_league_table(
        spark, write_landing_folder(tmp_path, [], audit_rows, shops)
    )
    assert collect_by_key(
        rankings_df,
        "store_number",
        "estate_rank",
        "region_rank",
        "rate_low",
        "rate_high",
    ) == {
        "004": pytest.approx((1, 1, 0.2065, 1.0), abs=1e-4),
        "001": pytest.approx((2, 1, 0.4902, 0.9433), abs=1e-4),
        "002": pytest.approx((2, 1, 0.3755, 0.9638), abs=1e-4),
        "003": pytest.approx((4, 3, 0.0, 0.6576), abs=1e-4),
    }


def test_pass_rates_are_weighted_by_category_sales_volume(spark, tmp_path):
    sales = (
        make_sales("ann", 0, 6)
        + make_sales("ann", 0, 2, category="knives")
        + [make_sale(category="beer")]
    )
    sales += [make_sale(category=None), make_sale(store="2")]
    audit_rows = make_audits("1", "y") + make_audits("1", "y?", category="knives")
    audit_rows += make_audits("1", "n", category="never sold")
    assert_same_rows(
        audits.trade_weighted_pass_rate(
            spark, write_landing_folder(tmp_path, sales, audit_rows)
        ),
        [("001", 9, 8, (6 * 1 + 2 * 0.5) / 8), ("002", 1, 0, None)],
    )


def test_audit_covers_user_for_ninety_days_at_any_shop(spark, tmp_path):
    sales = [
        make_sale("covered"),
        make_sale("lapsed"),
        make_sale("never", day="2025-04-01"),
    ]
    sales += [
        make_sale("left", day="2025-03-31"),
        make_sale("lapsed", day="2025-03-31"),
    ]
    audit_rows = [
        make_audit("covered", store="2", day="2025-04-01"),
        make_audit("lapsed", day="2025-03-31"),
    ]
    assert_same_rows(
        audits.audit_coverage_gaps(
            spark, write_landing_folder(tmp_path, sales, audit_rows)
        ),
        [
            ("001", "lapsed", 1, date(2025, 6, 30), date(2025, 3, 31), 91),
            ("001", "never", 1, date(2025, 4, 1), None, None),
        ],
    )


def test_retest_is_next_audit_date_with_non_null_outcome(spark, tmp_path):
    outcomes = {"01": "nny", "03": "?", "05": "yn", "20": "y", "25": "n"}
    audit_rows = [
        row
        for day in outcomes
        for row in make_audits(day, outcomes[day], day=f"2025-06-{day}")
    ]
    assert_same_rows(
        audits.retest_after_fail(spark, write_landing_folder(tmp_path, [], audit_rows)),
        [
            ("ann", date(2025, 6, 1), 2, 1, date(2025, 6, 5), 4, True),
            ("ann", date(2025, 6, 5), 1, 2, date(2025, 6, 20), 15, False),
            ("ann", date(2025, 6, 25), 1, 3, None, None, None),
        ],
    )


def test_attribution_uses_most_specific_match(spark, tmp_path):
    audit_rows = [
        make_audit(ref="confirmed", time="03:00"),
        make_audit(ref="other day", day="2025-06-29"),
        make_audit("bo", ref="other shop"),
        make_audit("Ann", ref="unknown user"),
        make_audit(ref="incomplete", day=None),
    ]
    data_dir = write_landing_folder(
        tmp_path, [make_sale(), make_sale("bo", store=None)], audit_rows
    )
    attribution_df = audits.audit_attribution_check(spark, data_dir)
    attribution_by_id = collect_by_key(
        attribution_df, "test_purchase_id", "attribution"
    )
    assert attribution_by_id == {
        row["test_purchase_id"]: row["test_purchase_id"] for row in audit_rows
    }
