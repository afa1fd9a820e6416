"""Tests that streaming jobs avoid redundant micro-batch scans, even with edge-case rows."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.records import to_arrow_table, make_audit, make_sale
from tests.test_streaming import process_sales_file
from tests.test_task_sizes import get_physical_plan
from tillwatch.sources.feeds import AUDITS
from tillwatch.sources.landing import get_landing_schema
from tillwatch.storage.tables import Table
from tillwatch.streaming import ingest
from tillwatch.streaming.audit_context import FailedAuditContext


@pytest.fixture
def passes(spark) -> Callable[[], int]:
    """Return a function counting the queries that scanned a cached batch since its last call."""
    status_store, last_seen_id = spark._jsparkSession.sharedState().statusStore(), -1

    def count_new_scans() -> int:
        nonlocal last_seen_id
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        queries, plans = status_store.executionsList().reverseIterator(), {}
        while (
            queries.hasNext() and (query := queries.next()).executionId() > last_seen_id
        ):
            plans[query.executionId()] = query.physicalPlanDescription()
        last_seen_id = max(plans, default=last_seen_id)
        return sum("InMemoryTableScan" in plan for plan in plans.values())

    count_new_scans()
    return count_new_scans


@pytest.mark.parametrize(("small_batch", "expected"), [(10_000, 2), (0, 3)])
def test_deduplication_counts_each_batch_once(
    spark, tmp_path, monkeypatch, passes, small_batch, expected
):
    """A batch is scanned to count and to write it. A large batch is also scanned for skew."""
    monkeypatch.setattr(ingest, "SMALL_BATCH_ROWS", small_batch)
    sales_with_id = [
        make_sale(ref="R1"),
        make_sale(ref="R1", day=None),
        make_sale(None, ref="R2", store="", time=""),
    ]
    sales_without_id = [make_sale(day="2025-01-01"), make_sale(ref="", day=None)]
    job = ingest.DeduplicatedIngest(spark, str(tmp_path))
    for batch in ("first", "second"):
        process_sales_file(
            job, batch, sales_with_id * 2 + sales_without_id + [make_sale(ref=batch)]
        )
        assert passes() == expected
    process_sales_file(job, "no ids", sales_without_id)
    process_sales_file(job, "empty", [])
    transaction_ids = [row.transaction_id for row in job.transactions.read().collect()]
    assert sorted(transaction_ids, key=str) == [None] * 6 + [
        "R1",
        "R1",
        "R2",
        "first",
        "second",
    ]


def test_precomputed_day_counts_give_same_partitioning_as_dataframe(spark, tmp_path):
    df = spark.range(500).selectExpr(
        "date_from_unix_date(nullif(id % 40, 7)) AS day", "id"
    )
    table = Table(
        spark, str(tmp_path), "day date, id bigint", dated_by="day", period="week"
    )
    day_counts = table.day_counts(df.filter("id < 90")) + table.day_counts(
        df.filter("id >= 90")
    )
    assert set(table.dealt(df, day_counts).collect()) == set(
        table.dealt(df, df).collect()
    )


def process_sales_and_audits(
    job: FailedAuditContext, name: str, sales: list[dict], audits: list[dict]
) -> None:
    """Write a sales file and an audits file to the inbox, then run the job."""
    inbox = Path(job.folder, "inbox", AUDITS.name)
    inbox.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(audits, get_landing_schema(AUDITS)), inbox / f"{name}.parquet"
    )
    process_sales_file(job, name, sales)


def test_skips_date_lookup_when_state_is_empty(spark, tmp_path, passes):
    """The only remaining scans are hot key detection and the three writes."""
    job = FailedAuditContext(spark, str(tmp_path))
    process_sales_and_audits(job, "first", [make_sale()], [make_audit()])
    assert passes() == 4
    process_sales_and_audits(job, "empty", [], [])
    assert job.context.read().count() == 1


def test_new_sales_match_stored_and_new_failed_audits_in_one_join(
    spark, tmp_path, monkeypatch
):
    job = FailedAuditContext(spark, str(tmp_path))
    plans = []
    original_append = Table.append

    def capture_append(table: Table, df, batch_id: int) -> None:
        if table is job.context:
            plans.append(get_physical_plan(df))
        original_append(table, df, batch_id)

    monkeypatch.setattr(Table, "append", capture_append)
    blanks = [{"user": None}, {"store": ""}, {"time": None}]
    for batch in ("old", "new"):
        sales = [make_sale(ref=batch, time="11:00")] * 2 + [
            make_sale(**blank) for blank in blanks
        ]
        audits = [make_audit(ref=batch)] * 3 + [make_audit(**blank) for blank in blanks]
        process_sales_and_audits(
            job,
            batch,
            [*sales, make_sale(time="10:59:59")],
            [*audits, make_audit(passed=None)],
        )
    pairs = job.context.read().select("test_purchase_id", "transaction_id").collect()
    assert sorted(pairs) == sorted(
        [(a, b) for a in ("old", "new") for b in ("old", "new")] * 6
    )
    scans = [line for line in plans[-1].splitlines() if "InMemoryTableScan" in line]
    assert sum("transaction_id" in line for line in scans) == 1
