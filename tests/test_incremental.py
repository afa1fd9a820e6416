"""Tests that incremental updates to stored aggregates match a full rebuild."""

from datetime import date

import pytest

from tests.compare import assert_same_rows, query_definition_rows
from tests.faults import list_data_files, list_partition_files, stopped_after
from tests.records import make_sale, make_sales, make_typed_sales
from tillwatch.plans.daily_summary import DailySummary
from tillwatch.storage import files
from tillwatch.storage.tables import Table


def expected_log(data_dir: str) -> list[tuple]:
    """Build one log entry per arrival month from a full run over all data received by its end."""
    batch_counts_sql = """
        SELECT date_trunc('month', received_at)::DATE, count(readable), count(*) - count(readable)
        FROM (FROM sales UNION ALL BY NAME FROM audits) GROUP BY ALL
    """
    entries = []
    for month, *counts in query_definition_rows(
        data_dir, "sales, audits", batch_counts_sql
    ):
        cutoff_predicate = f"date_trunc('month', received_at) <= '{month}'"
        filters = {
            "till_transactions": cutoff_predicate,
            "test_purchases": cutoff_predicate,
        }
        (state,) = query_definition_rows(
            data_dir, "latest_trading_date, training_flag_summary", **filters
        )
        entries.append((month, *counts, *state))
    return entries


def test_add_late_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    on_time_sales = [
        make_sale(day="2025-06-01"),
        make_sale(day="2025-06-02"),
        make_sale(day="2025-06-02", store=None),
    ]
    summary.rebuild(make_typed_sales(spark, on_time_sales))
    unaffected_files = list_partition_files(summary.table, "2025-06-01")
    batches = {
        "first": make_typed_sales(
            spark, make_sales("ann", 1, 2, day="2025-06-02", store=None)
        ),
        "second": make_typed_sales(
            spark, [make_sale(day=day) for day in ("2025-06-02", "2025-06-03", None)]
        ),
    }
    with stopped_after(files, "write_note"):
        summary.add_late(batches["first"], "first")
    for batch_id in ("first", "second", "first", "second"):
        summary.add_late(batches[batch_id], batch_id)
    assert_same_rows(
        summary.read(),
        [
            (date(2025, 6, 1), "001", 1, 0, 0, False),
            (date(2025, 6, 2), "001", 2, 0, 1, True),
            (date(2025, 6, 2), None, 3, 1, 2, True),
            (date(2025, 6, 3), "001", 1, 0, 1, True),
        ],
    )
    assert unaffected_files <= list_data_files(tmp_path)
