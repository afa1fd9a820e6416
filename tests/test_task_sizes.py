"""Tests that task counts scale with input size and that no task buffers all of its input rows."""

import gzip
import re
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.compare import assert_matches_sql
from tests.records import to_arrow_table, write_landing_folder, make_sale, session
from tillwatch.definitions import build_definition_sql
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    aggregate_sales_high_cardinality,
    aggregate_sales,
)
from tillwatch.reports import behaviour, training
from tillwatch.session import default_setting, tasks_sized_for
from tillwatch.sources.feeds import TRANSACTIONS
from tillwatch.sources.landing import LandingReader, get_landing_schema
from tillwatch.storage.tables import Table
from tillwatch.streaming import ingest

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
NUM_MONTHS = 24
SALES = [
    make_sale(
        f"user {n % 7}",
        ref=f"R{n}",
        store=str(n % 5),
        day=f"{2024 + n % NUM_MONTHS // 12}-{1 + n % 12:02}-15",
        checked="yn"[n % 11 % 2],
    )
    for n in range(1200)
]


class CapturedWrite(NamedTuple):
    path: str
    plan: str
    open_files: int
    reading_tasks: int


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tasks(spark, monkeypatch) -> int:
    """Lower ``ROWS_PER_TASK`` so ``SALES`` needs more tasks than cores. Return the task count."""
    rows_per_task = len(SALES) // (2 * spark.sparkContext.defaultParallelism + 9)
    monkeypatch.setattr("tillwatch.session.ROWS_PER_TASK", rows_per_task, raising=False)
    return -(-len(SALES) // rows_per_task)


@pytest.fixture
def writes(spark, settings, monkeypatch) -> list[CapturedWrite]:
    """Capture Parquet writes in a session with the concurrent file writer limit unset."""
    settings({MAX_FILE_WRITERS_KEY: 0})
    spark.conf.unset(MAX_FILE_WRITERS_KEY)
    captured = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        conf = writer._spark.conf
        limits = conf.get(MAX_FILE_WRITERS_KEY), conf.get(
            "spark.sql.files.minPartitionNum", "1"
        )
        captured.append(
            CapturedWrite(path, get_physical_plan(writer._df), *map(int, limits))
        )
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured


def assert_repartitioned_before_aggregation(plan: str, num_partitions: int) -> None:
    first_shuffle = plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert f", {num_partitions})" in first_shuffle.splitlines()[0]
    assert "Aggregate" not in first_shuffle


def test_high_cardinality_aggregation_matches_standard_aggregation(spark, tmp_path):
    sales_df = (
        LandingReader(
            spark, write_landing_folder(tmp_path, [*SALES, make_sale(None)] * 2)
        )
        .transactions()
        .repartition(5)
    )
    actual = aggregate_sales_high_cardinality(
        sales_df, CASHIER_KEYS, 9, together=["user_id"]
    ).collect()
    assert sorted(actual, key=repr) == sorted(
        aggregate_sales(sales_df, *CASHIER_KEYS).collect(), key=repr
    )


def test_training_effect_partitions_scale_with_sales_volume(
    spark, tmp_path, tasks, writes
):
    days = ("2024-04-15", "2024-04-16", "2024-07-14", "2025-03-01")
    sessions = [session(f"user {n % 3}", day=day) for n, day in enumerate(days)]
    data_dir = write_landing_folder(
        tmp_path, SALES, sessions=[*sessions, session("user 9", store="8")]
    )
    effect_df = training.training_effect(spark, data_dir)
    assert_repartitioned_before_aggregation(writes[-1].plan, tasks)
    assert re.search(
        rf"hashpartitioning\(user_id#\d+, {tasks}\)", get_physical_plan(effect_df)
    )
    assert (
        assert_matches_sql(effect_df, data_dir, build_definition_sql("training_effect"))
        == 5
    )


def make_csv_upload(ref: str) -> bytes:
    """Return the contents of a CSV upload with one synthetic sale."""
    return f"{','.join(TRANSACTIONS.fields)}\n{ref},1,2025-06-30,12:00,ann,wine,n,\n".encode()


def test_default_setting_persists_until_last_context_exits(spark):
    conf_key = "spark.sql.files.maxPartitionNum"
    first, second = (default_setting(spark, conf_key, "7") for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key, None) is None


def test_default_setting_does_not_override_explicit_config(spark, settings):
    settings({MAX_FILE_WRITERS_KEY: "3"})
    with default_setting(spark, MAX_FILE_WRITERS_KEY, "7"):
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"


def filter_sales_writes(writes: list[CapturedWrite]) -> list[CapturedWrite]:
    """Return data writes to the transactions table, excluding those that clear replaced folders."""
    return [
        w
        for w in writes
        if "transactions/version=" in w.path and "transaction_id" in w.plan
    ]


def assert_aggregated_in_write_stage(write: CapturedWrite) -> None:
    assert write.plan.partition("Exchange")[0].count("HashAggregate") == 2


def test_rows_are_balanced_across_tasks_despite_partition_skew(spark, tmp_path, tasks):
    skewed_sales = [{**row, "transaction_date": None} for row in SALES[:900]] + SALES[
        900:
    ]
    sales_df = (
        LandingReader(spark, write_landing_folder(tmp_path, skewed_sales))
        .transactions()
        .drop("received_at")
    )
    table = Table(
        spark, f"{tmp_path}/table", TRANSACTIONS.schema, dated_by="transaction_date"
    )
    repartitioned_df = table.dealt(sales_df.union(sales_df), like=sales_df).distinct()
    sizes = [size for _, size in repartitioned_df.groupBy("task").count().collect()]
    assert sum(sizes) == len(SALES)
    assert max(sizes) < 2 * len(SALES) / tasks


def assert_months_written_unsorted(
    writes: list[CapturedWrite], num_writes: int = 1
) -> None:
    """Assert that each task may keep one file open per month; otherwise Spark sorts its rows."""
    assert [write.open_files > NUM_MONTHS for write in filter_sales_writes(writes)] == [
        True
    ] * num_writes


def test_writes_all_partitions_when_file_writer_limit_is_exceeded(
    spark, tmp_path, writes
):
    df = spark.range(600, numPartitions=1).selectExpr(
        "date_from_unix_date(id % 60) AS day", "id"
    )
    table = Table(
        spark, str(tmp_path), "day date, id bigint", dated_by="day", period="day"
    )
    table.replace(df)
    assert len(table.periods()) == 60
    assert sorted(table.read().collect()) == sorted(df.collect())


def test_concurrent_logins_partitions_scale_with_sales_volume(spark, tmp_path, tasks):
    data_dir = write_landing_folder(tmp_path, SALES)
    logins_df = behaviour.concurrent_logins(spark, data_dir)
    assert_repartitioned_before_aggregation(get_physical_plan(logins_df), tasks)
    assert re.search(
        rf"hashpartitioning\(user_id#\d+, hour#\d+, {tasks}\)",
        get_physical_plan(logins_df),
    )
    assert (
        assert_matches_sql(
            logins_df, data_dir, build_definition_sql("concurrent_logins")
        )
        == 7
    )


@pytest.mark.parametrize("small_batch", [0, 10_000])
def test_stream_deduplicates_in_write_stage(
    spark, tmp_path, monkeypatch, writes, small_batch
):
    monkeypatch.setattr(ingest, "SMALL_BATCH_ROWS", small_batch, raising=False)
    edge_cases = [
        make_sale(),
        make_sale(),
        make_sale(ref="undated", day=None),
        {**SALES[0], "category": "beer"},
    ]
    inbox = tmp_path / "inbox" / TRANSACTIONS.name
    inbox.mkdir(parents=True)
    job = ingest.DeduplicatedIngest(spark, f"{tmp_path}/job")
    for batch_id, rows in enumerate(
        [SALES[:800] + edge_cases, SALES[400:] + [SALES[-1]] * 500 + edge_cases]
    ):
        pq.write_table(
            to_arrow_table(rows, get_landing_schema(TRANSACTIONS)),
            inbox / f"{batch_id}.parquet",
        )
        job.run(str(inbox.parent))
    transaction_ids = [row.transaction_id for row in job.transactions.read().collect()]
    expected = [row["transaction_id"] for row in SALES + edge_cases] + [None, None]
    assert sorted(transaction_ids, key=repr) == sorted(expected, key=repr)
    assert len(filter_sales_writes(writes)) == 2
    for write in filter_sales_writes(writes):
        assert_aggregated_in_write_stage(write)


def test_mixed_file_sizes_are_read_into_balanced_partitions(
    spark, tmp_path, monkeypatch
):
    spark.conf.unset(FILE_OPEN_COST_KEY)
    monkeypatch.setattr("tillwatch.session.ROWS_PER_TASK", 50_000)
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    for rows_per_file in (50_000, 1):
        values_df = spark.range(
            rows_per_file * num_partitions, numPartitions=num_partitions
        ).selectExpr("xxhash64(id) AS value")
        values_df.write.mode("append").parquet(str(tmp_path))
    df = spark.read.parquet(str(tmp_path))
    original_conf = spark.conf.getAll
    with tasks_sized_for(df):
        sizes = dict(
            df.selectExpr("spark_partition_id() AS n").groupBy("n").count().collect()
        )
    assert sum(sizes.values()) == 50_001 * num_partitions
    assert max(sizes.values()) < 100_000
    assert spark.conf.getAll == original_conf


def assert_user_shuffle_partitions(num_partitions: int, write: CapturedWrite) -> None:
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*user_id[^)]* (\d+)\)", write.plan
    )
    assert set(partition_counts) == {str(num_partitions)}


def assert_cashier_aggregation_partitions(
    num_partitions: int, writes: list[CapturedWrite], num_writes: int = 1
) -> None:
    aggregation_writes = [
        write for write in writes if "partial_count(id_check_complete" in write.plan
    ]
    assert [write.reading_tasks for write in aggregation_writes] == [
        num_partitions
    ] * num_writes
    for write in aggregation_writes:
        assert_user_shuffle_partitions(num_partitions, write)
