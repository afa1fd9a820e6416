"""Tests that operators which bucket a cashier's timeline are correct across bucket boundaries."""

from datetime import date, datetime, timedelta

from tests.compare import assert_same_rows, collect_by_key
from tests.records import make_audit, write_landing_folder, make_sale, make_sales
from tillwatch.reports import audits, behaviour


def make_sale_at(timestamp: str, **overrides) -> dict:
    day, time = timestamp.split()
    return make_sale(day=day, time=time, **overrides)


def test_shift_ends_only_when_gap_exceeds_three_hours(spark, tmp_path):
    timestamps = [
        "2025-06-01 21:00",
        "2025-06-02 00:00",
        "2025-06-02 03:00",
        "2025-06-02 06:00:01",
    ]
    start, _, end, next_start = map(datetime.fromisoformat, timestamps)
    shifts_df = behaviour.cashier_shifts(
        spark, write_landing_folder(tmp_path, [make_sale_at(ts) for ts in timestamps])
    )
    assert_same_rows(
        shifts_df.select("shift_start", "shift_end", "transactions"),
        [(start, end, 3), (next_start, next_start, 1)],
    )


def test_longest_unchecked_run_spans_month_boundaries(spark, tmp_path):
    sales = [
        make_sale_at("2025-01-05 10:00", checked="y"),
        *[make_sale_at("2025-01-06 10:00")] * 3,
        # Checked sales sort first on timestamp ties, so the run starts with this sale.
        make_sale_at("2025-01-31 23:59"),
        make_sale_at("2025-01-31 23:59", checked="y"),
        make_sale_at("2025-02-10 10:00"),
        make_sale_at("2025-02-11 10:00", checked=None),
        *[make_sale_at("2025-05-01 00:00")] * 2,
        make_sale_at("2025-05-02 10:00", checked="y"),
        *[make_sale_at("2025-05-03 10:00")] * 4,
    ]
    (run,) = behaviour.longest_unchecked_runs(
        spark, write_landing_folder(tmp_path, sales)
    ).collect()
    assert run[2:] == (4, datetime(2025, 1, 31, 23, 59), datetime(2025, 5, 1), False)


def test_audit_matches_nearest_sale_across_hour_and_day_boundaries(spark, tmp_path):
    sales = [
        make_sale_at("2025-06-29 23:55", user="tie", ref="earlier"),
        make_sale_at("2025-06-30 00:05", user="tie", ref="a later one"),
        *(
            make_sale_at("2025-06-30 00:00", user="same time", ref=ref)
            for ref in (None, "b", "B")
        ),
        make_sale_at("2025-06-30 00:10", user="at the limit", ref="in"),
        make_sale_at("2025-06-29 23:49:59", user="beyond it", ref="out"),
    ]
    audit_rows = [
        make_audit(user, time="00:00") for user in {row["user_id"] for row in sales}
    ]
    matches_df = audits.audit_till_match(
        spark, write_landing_folder(tmp_path, sales, audit_rows)
    )
    assert collect_by_key(
        matches_df, "user_id", "transaction_id", "offset_seconds"
    ) == {
        "tie": ("earlier", -300),
        "same time": ("B", 0),
        "at the limit": ("in", 600),
        "beyond it": (None, None),
    }


def test_thirty_day_windows_around_failed_audit_exclude_audit_date(spark, tmp_path):
    failed_on = date(2025, 3, 15)
    flags_by_offset = {-31: "y", -30: "n", 0: "y", 1: "y", 30: "n", 31: "y"}
    sales = [
        make_sale(day=str(failed_on + timedelta(n)), checked=flag)
        for n, flag in flags_by_offset.items()
    ]
    data_dir = write_landing_folder(
        tmp_path, sales, [make_audit(day=str(failed_on))] * 2
    )
    rates_df = audits.check_rate_around_fails(spark, data_dir)
    assert rates_df.collect() == [("001", "ann", failed_on, 1, 0.0, 2, 0.5)]


def test_change_point_is_first_eligible_date_when_check_rate_is_constant(
    spark, tmp_path
):
    sales = [
        row
        for day in range(1, 9)
        for row in make_sales("ann", 2, 10, day=f"2025-06-0{day}")
    ]
    change_points_df = behaviour.check_rate_change_points(
        spark, write_landing_folder(tmp_path, sales)
    )
    assert change_points_df.collect() == [
        ("001", "ann", date(2025, 6, 4), 30, 50, 0.2, 0.2)
    ]
