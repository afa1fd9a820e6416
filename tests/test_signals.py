"""Boundary tests for the scoring rules, with hand-calculated expected values."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_by_key
from tests.records import make_audit, write_landing_folder, make_sale, make_sales
from tillwatch import Thresholds
from tillwatch.labels import (
    ABOVE_BASELINE,
    BELOW_BASELINE,
    VERY_HIGH_CHECK_RATE,
    HIGH_PASS_RATE,
    LOW_PASS_RATE,
    NORMAL,
    VERY_LOW_CHECK_RATE,
    UNSCORED,
    UNSCORED_FOR_HIGH_PASS,
)
from tillwatch.operators.percentiles import compute_rate_percentiles
from tillwatch.reports import training


@pytest.mark.parametrize(
    ("cashiers", "cutoffs", "expected"),
    [
        pytest.param(
            [(2, 20), (4, 20), (5, 20), (6, 20), (8, 20)],
            (0.12, 0.34),
            [VERY_LOW_CHECK_RATE, NORMAL, NORMAL, NORMAL, VERY_HIGH_CHECK_RATE],
            id="interpolated",
        ),
        pytest.param(
            [(0, 20), (2, 20), (4, 20), (6, 20), (18, 20)],
            (0.05, 0.5),
            [VERY_LOW_CHECK_RATE, NORMAL, NORMAL, NORMAL, VERY_HIGH_CHECK_RATE],
            id="clamped",
        ),
        pytest.param(
            [(12, 20)] * 3,
            (0.6, 0.5),
            [VERY_LOW_CHECK_RATE] * 3,
            id="crossed, so low wins",
        ),
        pytest.param(
            [(9, 9), (2, 10), (0, 11)],
            (0.05, 0.17),
            [UNSCORED, UNSCORED, VERY_LOW_CHECK_RATE],
            id="ten sales shape the cutoffs but are unscored",
        ),
        pytest.param(
            [(1, 3), (2, 9)], (0.05, 0.5), [UNSCORED] * 2, id="nobody has enough sales"
        ),
    ],
)
def test_check_rate_cutoffs_and_labels(spark, tmp_path, cashiers, cutoffs, expected):
    rows = [
        row
        for user, counts in enumerate(cashiers)
        for row in make_sales(str(user), *counts)
    ]
    flags_df = training.user_check_rate_flags(
        spark, write_landing_folder(tmp_path, rows)
    )
    assert_same_rows(
        flags_df.select("user_id", "low_cutoff", "high_cutoff", "check_rate_flag"),
        [(str(user), *cutoffs, label) for user, label in enumerate(expected)],
    )


def test_percentiles_match_exact_quantiles_across_distributions(spark):
    rng = np.random.default_rng(0)
    groups = {
        "single": [0.3],
        "ends": [0.0, 1.0],
        "tied": rng.integers(0, 4, 500) / 3,
        "in one bin": 0.5 + rng.random(300) * 1e-6,
        None: rng.random(1001),
    }
    quantiles = {"least": 0, "low": 0.05, "median": 0.5, "high": 0.85, "most": 1}
    rows = [(name, float(rate)) for name, rates in groups.items() for rate in rates]
    df = spark.createDataFrame([*rows, ("ends", None)], "name string, rate double")
    assert_same_rows(
        compute_rate_percentiles(df, "rate", quantiles, by=["name"]),
        [
            (name, *np.quantile(rates, list(quantiles.values())))
            for name, rates in groups.items()
        ],
        tolerance=1e-14,
    )


def test_pass_rate_labels_and_blind_spot_flags(spark, tmp_path):
    expected = {
        "0/5": (UNSCORED, UNSCORED, False),
        "4/6": (LOW_PASS_RATE, LOW_PASS_RATE, False),
        "8/10": (NORMAL, UNSCORED_FOR_HIGH_PASS, False),
        "29/29": (NORMAL, UNSCORED_FOR_HIGH_PASS, True),
        "30/30": (HIGH_PASS_RATE, HIGH_PASS_RATE, False),
        "38/40": (HIGH_PASS_RATE, HIGH_PASS_RATE, False),
        "37/40": (NORMAL, NORMAL, False),
    }
    rows = make_sales("never checks", 0, 12, passed="y") + make_sales(
        "no outcomes", 6, 6, passed=None
    )
    for user in expected:
        passes, checks = map(int, user.split("/"))
        rows += make_sales(user, passes, passes)
        rows += [make_sale(user, checked="y", passed="n")] * (checks - passes)
    expected["no outcomes"] = (NORMAL, NORMAL, False)

    data_dir = write_landing_folder(tmp_path, rows)
    base_flags = collect_by_key(
        training.user_pass_rate_flags(spark, data_dir), "user_id", "pass_rate_flag"
    )
    refined_flags = training.pass_rate_blind_spot(spark, data_dir)
    refined_flags = collect_by_key(
        refined_flags, "user_id", "pass_rate_flag", "would_be_high"
    )
    assert {
        user: (base_flags[user], *refined_flags[user]) for user in base_flags
    } == expected


def test_category_labels(spark, tmp_path):
    cases = [
        ("wide gap", "wine", 0, 6, 0.5, BELOW_BASELINE),
        ("wide gap", "beer", 6, 6, -0.5, ABOVE_BASELINE),
        ("few sales", "wine", 0, 5, 0.5, UNSCORED),
        ("few sales", "beer", 5, 5, -0.5, UNSCORED),
        ("none of 14", "wine", 0, 14, 0.0, NORMAL),
        ("none of 15", "wine", 0, 15, 0.0, BELOW_BASELINE),
        # As doubles, 0.35 - 0.2 falls just short of 0.15 and 0.5 - 0.35 just exceeds it.
        ("on the edge", "wine", 4, 20, 0.15, NORMAL),
        ("on the edge", "beer", 10, 20, -0.15, ABOVE_BASELINE),
    ]
    rows = [
        row
        for user, category, k, n, *_ in cases
        for row in make_sales(user, k, n, category=category)
    ]
    flags_df = training.user_category_check_rate_flags(
        spark, write_landing_folder(tmp_path, rows)
    )
    assert_same_rows(
        flags_df.select(
            "user_id", "category", "gap_vs_baseline", "category_check_rate_flag"
        ),
        [(user, category, gap, label) for user, category, _, _, gap, label in cases],
    )


def test_recent_failures_include_day_90_and_future_dates(spark, tmp_path):
    days = ["2025-03-31", "2025-04-01", "2025-06-30", "2025-07-02", None]
    audits = [make_audit(ref=day, day=day) for day in days] + [
        make_audit(passed=None),
        make_audit(passed="y"),
    ]
    failures_df = training.recent_test_purchase_fails(
        spark, write_landing_folder(tmp_path, [make_sale()], audits)
    )
    days_since_fail = collect_by_key(failures_df, "test_purchase_id", "days_since_fail")
    assert days_since_fail == {"2025-04-01": 90, "2025-06-30": 0, "2025-07-02": -2}


def test_recent_failures_are_empty_without_dated_sale_or_as_of_date(spark, tmp_path):
    data_dir = write_landing_folder(tmp_path, [make_sale(day=None)], [make_audit()])
    assert training.recent_test_purchase_fails(spark, data_dir).isEmpty()
    (failure,) = training.recent_test_purchase_fails(
        spark, data_dir, as_of="2025-07-03"
    ).collect()
    assert failure.days_since_fail == 3


def test_signals_are_combined_per_cashier(spark, tmp_path):
    rows = [
        *make_sales("rover", 0, 15),
        *make_sales("rover", 0, 15, store="002"),
        *make_sales("rover", 1, 2, store="003"),
        *make_sales("vague", 0, 15, category=None),
        *make_sales("lost", 6, 12, store=None),
        *make_sales(None, 57, 800),
    ]
    audits = [
        make_audit("rover", category=category)
        for category in ("wine", "beer", "wine", None)
    ]
    audits += [
        make_audit("vague", category=None),
        make_audit("never sells"),
        make_audit(None),
    ]
    multi_store_flags = (True, "beer, wine, wine", True, "wine, wine")
    no_flags = (False, None, False, None)
    assert_same_rows(
        training.training_flags(spark, write_landing_folder(tmp_path, rows, audits)),
        [
            (
                "001",
                "rover",
                15,
                0.0,
                VERY_LOW_CHECK_RATE,
                0,
                None,
                UNSCORED,
                *multi_store_flags,
            ),
            (
                "002",
                "rover",
                15,
                0.0,
                VERY_LOW_CHECK_RATE,
                0,
                None,
                UNSCORED,
                *multi_store_flags,
            ),
            ("003", "rover", 2, 0.5, UNSCORED, 1, 1.0, UNSCORED, *multi_store_flags),
            (
                "001",
                "vague",
                15,
                0.0,
                VERY_LOW_CHECK_RATE,
                0,
                None,
                UNSCORED,
                True,
                None,
                False,
                None,
            ),
            (None, "lost", 12, 0.5, VERY_HIGH_CHECK_RATE, 0, None, UNSCORED, *no_flags),
            ("001", None, 800, 0.0712, NORMAL, 0, None, UNSCORED, *no_flags),
        ],
    )


def test_all_signals_respect_custom_thresholds(spark, tmp_path):
    rows = make_sales("ann", 0, 2) + make_sales("ann", 2, 2, category="beer")
    data_dir = write_landing_folder(tmp_path, rows, [make_audit(day="2024-12-01")])
    thresholds = Thresholds(
        min_transactions=1,
        min_checks=1,
        min_checks_for_high=2,
        lookback_days=365,
        min_category_transactions=1,
    )
    assert training.training_flag_summary(spark, data_dir).first() == (0, 0, 0, 0, 1)
    assert training.training_flag_summary(spark, data_dir, thresholds).first() == (
        1,
        1,
        1,
        1,
        1,
    )
    assert spark.sql("SELECT pass_rate_flag FROM training_flags").first() == (
        HIGH_PASS_RATE,
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"high_percentile": 85},
        {"low_floor": "5%"},
        {"lookback_days": -1},
        {"lookback_days": 1.5},
    ],
)
def test_rejects_invalid_thresholds(mistake):
    with pytest.raises(ValueError, match=next(iter(mistake))):
        Thresholds(**mistake)


def test_unscored_or_missing_month_ends_low_check_rate_streak(spark, tmp_path):
    sales_by_month = {1: 11, 2: 11, 3: 12, 4: 10, 5: 11, 6: 11, 8: 11, 9: 11, 10: 11}
    rows = [
        make_sale(day=f"2024-{month:02}-15")
        for month, n in sales_by_month.items()
        for _ in range(n)
    ]
    streaks = training.persistent_low_checkers(
        spark, write_landing_folder(tmp_path, rows)
    ).collect()
    summary = [
        (r.first_month.month, r.last_month.month, r.transactions, r.ongoing)
        for r in streaks
    ]
    assert sorted(summary) == [(1, 3, 34, False), (8, 10, 33, True)]
