"""Tests that streaming results match batch results across micro-batch boundaries and crashes."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, query_definition_rows
from tests.faults import list_data_files, stopped_after
from tests.records import (
    DEFAULT_RECEIVED_AT,
    to_arrow_table,
    write_landing_folder,
    make_sale,
    make_sales,
)
from tillwatch.sources.feeds import TRANSACTIONS
from tillwatch.sources.landing import get_landing_schema
from tillwatch.storage.tables import Table
from tillwatch.streaming.alerts import ZeroCheckAlerts
from tillwatch.streaming.audit_context import FailedAuditContext
from tillwatch.streaming.hourly import HourlyShopChecks
from tillwatch.streaming.ingest import DeduplicatedIngest, TransactionIngest
from tillwatch.streaming.job import StreamJob

NUM_BATCHES = 3


def run_in_batches(
    job: StreamJob, data_dir: str, crash_after: tuple, in_order=False
) -> None:
    """Split the input into micro-batches and restart the job for each one.

    In the second batch, the job crashes after writing its output but before Spark commits it.
    """
    inbox = Path(job.folder, "inbox")
    rng = random.Random(0)
    tables = {
        feed.name: pq.read_table(f"{data_dir}/{feed.name}.parquet")
        for feed in job.feeds
    }
    batch_ids = {}
    for name, table in tables.items():
        times = table["received_at"].to_pylist()
        arrival_ranks = {time: rank for rank, time in enumerate(sorted(set(times)))}
        by_arrival = [
            arrival_ranks[time] * NUM_BATCHES // len(arrival_ranks) for time in times
        ]
        batch_ids[name] = (
            by_arrival if in_order else rng.choices(range(NUM_BATCHES), k=len(times))
        )
        (inbox / name).mkdir(parents=True)

    for batch_id in range(NUM_BATCHES):
        for name, table in tables.items():
            rows = table.filter(
                [assigned_id == batch_id for assigned_id in batch_ids[name]]
            )
            pq.write_table(rows, inbox / name / f"{batch_id}.parquet")
        if batch_id == 1:
            with stopped_after(*crash_after):
                job.run(str(inbox))
        job.run(str(inbox))


def test_ingest_stores_or_quarantines_every_row_once(spark, messy_dir, tmp_path):
    job = TransactionIngest(spark, str(tmp_path))
    run_in_batches(job, messy_dir, (Table, "append"))
    rows = query_definition_rows(messy_dir, "sales")
    assert_same_rows(
        job.transactions.read(), [row for *row, is_valid in rows if is_valid]
    )
    quarantine_df = job.quarantine.read()
    assert quarantine_df.count() == sum(not is_valid for *_, is_valid in rows)
    invalid_date_rows = quarantine_df.filter("reason = 'transaction_date'").collect()
    assert {row.transaction_date for row in invalid_date_rows} == {
        "2025-02-30",
        "2025-6-1",
    }


def test_job_with_trigger_interval_ingests_new_files_as_they_arrive(spark, tmp_path):
    inbox = tmp_path / "inbox" / TRANSACTIONS.name
    inbox.mkdir(parents=True)
    job = TransactionIngest(spark, str(tmp_path))
    (query,) = job.start(str(inbox.parent), interval="100 milliseconds")
    try:
        for count, user in enumerate(["ann", "bo"], start=1):
            upload = Path(
                write_landing_folder(tmp_path / user, [make_sale(user)]),
                f"{TRANSACTIONS.name}.parquet",
            )
            (inbox / f"{user}.parquet").hardlink_to(upload)
            query.processAllAvailable()
            assert job.transactions.read().count() == count
    finally:
        query.stop()


def test_deduplicates_across_batches_and_restarts(spark, messy_dir, tmp_path):
    job = DeduplicatedIngest(spark, str(tmp_path))
    run_in_batches(job, messy_dir, (Table, "append"))
    query = """
        WITH typed AS (SELECT * EXCLUDE (received_at, readable) FROM sales)
        SELECT DISTINCT * FROM typed WHERE transaction_id IS NOT NULL
        UNION ALL SELECT * FROM typed WHERE transaction_id IS NULL
    """
    assert_same_rows(
        job.transactions.read(), query_definition_rows(messy_dir, "sales", query)
    )


def test_hourly_aggregates_exclude_only_late_and_null_timestamp_sales(
    spark, messy_dir, tmp_path
):
    job = HourlyShopChecks(spark, str(tmp_path))
    run_in_batches(job, messy_dir, (Table, "append"))
    on_time = "received_at <= transaction_datetime + INTERVAL 48 HOUR"
    hourly_query = f"""
        SELECT
            store_number, date_trunc('hour', transaction_datetime),
            count(*), count(*) FILTER (id_check_complete), avg(id_check_complete::INT)
        FROM sales WHERE {on_time} GROUP BY ALL
    """
    excluded_query = f"""
        SELECT * EXCLUDE (readable), if(transaction_datetime IS NULL, 'untimed', 'late')
        FROM sales WHERE ({on_time}) IS NOT TRUE
    """
    assert_same_rows(
        job.hours(), query_definition_rows(messy_dir, "sales", hourly_query)
    )
    assert_same_rows(
        job.set_aside.read(), query_definition_rows(messy_dir, "sales", excluded_query)
    )


@pytest.mark.parametrize("tables_written", [1, 2, 3])
def test_failed_audits_join_to_sales_regardless_of_arrival_order(
    spark, messy_dir, tmp_path, tables_written
):
    job = FailedAuditContext(spark, str(tmp_path))
    run_in_batches(job, messy_dir, (Table, "append", tables_written))
    query = """
        SELECT
            store_number, user_id, test_purchase_id, test_purchase_datetime,
            transaction_id, transaction_datetime, sales.category, id_check_complete
        FROM audits JOIN sales USING (store_number, user_id)
        WHERE NOT test_purchase_pass
            AND date_diff('second', transaction_datetime, test_purchase_datetime) BETWEEN 0 AND 3600
    """
    assert_same_rows(
        job.context.read(), query_definition_rows(messy_dir, "sales, audits", query)
    )


def reference_alerts(data_dir: str, threshold: int) -> list[tuple]:
    """Compute expected alerts by evaluating the alert condition per group at each arrival time."""
    query = """
        SELECT store_number, user_id, category, received_at, id_check_complete FROM cashier_sales
    """
    groups = defaultdict(list)
    for row in query_definition_rows(data_dir, "cashier_sales", query):
        groups[row[:3]].append(row[3:])
    alerts = []
    for group_key, rows in groups.items():
        cleared_at = min((time for time, checked in rows if checked), default=None)
        for as_of in sorted({time for time, _ in rows}):
            flags = [checked for time, checked in rows if time <= as_of]
            if len(flags) >= threshold and False in flags and True not in flags:
                alerts.append((*group_key, as_of, len(flags), cleared_at))
                break
    return alerts


@pytest.mark.parametrize("limit", [15, 2])
def test_alerts_match_reference_implementation(spark, messy_dir, tmp_path, limit):
    job = ZeroCheckAlerts(spark, str(tmp_path), limit)
    run_in_batches(job, messy_dir, (Table, "update"), in_order=True)
    expected = reference_alerts(messy_dir, limit)
    assert expected
    assert_same_rows(job.alerts(), expected)


def test_alert_requires_known_unchecked_sale_and_clears_on_id_check(spark, tmp_path):
    times = [datetime(2025, 6, 1) + timedelta(hours=n) for n in range(30)]
    rows = [make_sale("blank", checked=None, received=time) for time in times]
    rows += [
        make_sale("blank", received=times[24]),
        make_sale("blank", checked="y", received=times[27]),
    ]
    rows += make_sales("just in time", 0, 14, received=times[0])
    rows += make_sales("just in time", 1, 5, received=times[12])
    job = ZeroCheckAlerts(spark, str(tmp_path))
    run_in_batches(
        job,
        write_landing_folder(tmp_path / "landed", rows),
        (Table, "update"),
        in_order=True,
    )
    assert job.alerts().collect() == [
        ("001", "blank", "wine", times[24], 26, times[27])
    ]


def process_sales_file(job: StreamJob, name: str, rows: list[dict]) -> None:
    """Write a sales file to the inbox, then run the job."""
    inbox = Path(job.folder, "inbox", TRANSACTIONS.name)
    inbox.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, get_landing_schema(TRANSACTIONS)),
        inbox / f"{name}.parquet",
    )
    job.run(str(inbox.parent))


def test_alerts_combine_rows_with_same_arrival_time_across_batches(spark, tmp_path):
    job = ZeroCheckAlerts(spark, str(tmp_path))
    process_sales_file(
        job, "first", make_sales("cleared", 0, 15) + make_sales("recounted", 0, 15)
    )
    process_sales_file(
        job, "second", make_sales("cleared", 1, 1) + make_sales("recounted", 0, 2)
    )
    assert job.alerts().collect() == [
        ("001", "recounted", "wine", DEFAULT_RECEIVED_AT, 17, None)
    ]


def test_small_batch_rewrites_only_affected_state_bucket(spark, tmp_path):
    job = ZeroCheckAlerts(spark, str(tmp_path), buckets=8)
    process_sales_file(job, "first", [make_sale(str(user)) for user in range(100)])
    files_before = list_data_files(tmp_path / "zero_checks")
    process_sales_file(job, "second", [make_sale("7")])
    assert (len(files_before), len(files_before - list_data_files(tmp_path))) == (8, 1)
