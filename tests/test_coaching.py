"""Tests for training cases and training effects against repeated full runs and worked examples."""

from datetime import date, timedelta

from tests.compare import assert_same_rows
from tests.records import (
    make_audit,
    write_landing_folder,
    make_sale,
    make_sales,
    session,
)
from tillwatch.reports import training

SIGNALS = ("check_rate", "pass_rate", "recent_fail", "category_check")
RAISED_SIGNALS_SQL = """
    SELECT
        store_number, user_id,
        odd_check_rate, odd_pass_rate, has_recent_test_purchase_fail, has_category_check_issue
    FROM raised_signals WHERE store_number IS NOT NULL AND user_id IS NOT NULL
"""


def date_cutoff_predicate(column: str, cutoff_date: date) -> str:
    return f"length({column}) = 10 AND try_cast({column} AS DATE) <= '{cutoff_date}'"


def test_case_closes_when_failure_expires_and_reopens_on_new_failure(spark, tmp_path):
    rows = [
        make_sale(day=f"2025-{day}") for day in ("01-20", "02-10", "05-20", "06-05")
    ]
    failed_audits = [
        make_audit(day="2025-01-21"),
        make_audit(day="2025-06-05"),
        make_audit(day="2025-06-06"),
    ]
    sessions = [
        session(day=day, store="9")
        for day in ("2025-01-31", "2025-02-01", "2025-06-06")
    ]
    assert_same_rows(
        training.training_case_log(
            spark,
            write_landing_folder(tmp_path, rows, failed_audits, sessions=sessions),
        ).drop("store_number", "user_id"),
        [
            ("recent_fail", date(2025, 2, 10), date(2025, 5, 20), 99, date(2025, 2, 1)),
            ("recent_fail", date(2025, 6, 5), None, 0, None),
        ],
    )


def test_peer_group_excludes_users_trained_by_end_of_post_period(spark, tmp_path):
    def offset_date(offset: int) -> str:
        return str(date(2025, 3, 1) + timedelta(offset))

    checks_by_offset = {-91: 4, -90: 1, 0: 4, 90: 3, 91: 0}
    rows = [
        row
        for offset, n in checks_by_offset.items()
        for row in make_sales("ann", n, 4, day=offset_date(offset))
    ]
    rows += make_sales("peer", 0, 4, day=offset_date(-1)) + make_sales(
        "peer", 1, 4, day=offset_date(1)
    )
    rows += make_sales("trained", 4, 4, day=offset_date(-1))
    audits = [
        make_audit(day=offset_date(-5)),
        make_audit(day=offset_date(5), passed="y"),
        make_audit(day=offset_date(6), passed=None),
    ]
    sessions = [session(day=offset_date(0))] * 2
    sessions += [
        session("peer", store=None, day=offset_date(91)),
        session("trained", store="", day=offset_date(90)),
    ]
    data_dir = write_landing_folder(tmp_path, rows, audits, sessions=sessions)
    (row,) = training.training_effect(spark, data_dir).collect()
    assert row[4:11] == (4, 4, 0.25, 0.75, 0.0, 0.25, 0.25)
    assert row[11:] == (1, 2, 0.0, 0.5, None, None, None)
