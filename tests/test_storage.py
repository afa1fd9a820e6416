"""Tests that table writes are atomic and idempotent under failures, interruptions and retries."""

from datetime import date
from itertools import islice
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.faults import list_data_files, list_partition_files, stopped_after
from tillwatch.storage import files, tables
from tillwatch.storage.scratch import alternating_paths, materialise, get_shared_folder
from tillwatch.storage.tables import Table

SCHEMA = "day date, amount bigint"
MAY, JUNE = date(2025, 5, 9), date(2025, 6, 9)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame) -> Table:
    table = Table(spark, f"{tmp_path}/takings", SCHEMA, dated_by="day")
    table.replace(frame((MAY, 1), (JUNE, 2), (None, 3)))
    return table


def collect_amounts(rows) -> list[int]:
    return sorted(row.amount for row in rows.collect())


def times_ten(rows):
    return rows.withColumn("amount", col("amount") * 10)


def test_replace_overwrites_all_existing_rows(table, frame):
    table.replace(frame((JUNE, 7)))
    assert collect_amounts(table.read()) == [7]
    table.replace(frame())
    assert collect_amounts(table.read()) == []


def test_table_exists_after_empty_write(spark, tmp_path, frame):
    table = Table(spark, f"{tmp_path}/new", SCHEMA)
    assert not table.exists()
    assert table.read().dtypes == [("day", "date"), ("amount", "bigint")]
    table.replace(frame())
    assert table.exists()


def test_write_conforms_rows_to_declared_schema(spark, table):
    df = spark.createDataFrame(
        [("spare", 7, JUNE)], "note string, amount int, day date"
    )
    table.replace(df)
    stored_df = spark.read.parquet(f"{table.path}/*/period=2025-06-01")
    assert stored_df.dtypes == [("day", "date"), ("amount", "bigint")]


def test_failed_write_leaves_table_unchanged(table, frame):
    def inject_error(rows):
        return rows.withColumn("amount", raise_error(lit("bad row")).cast("long"))

    with pytest.raises(Exception, match="bad row"):
        table.replace(inject_error(frame((MAY, 7))))
    with pytest.raises(Exception, match="bad row"):
        table.update(table.periods(), inject_error)
    assert collect_amounts(table.read()) == [1, 2, 3]


def test_update_rewrites_only_target_partitions_and_can_empty_them(table):
    may_files = list_partition_files(table, "2025-05-01")
    table.update(["2025-06-01", "undated"], lambda rows: times_ten(rows.dropna()))
    assert collect_amounts(table.read()) == [1, 20]
    assert may_files <= list_data_files(table.path)


@pytest.mark.parametrize(
    ("step", "expected"), [("children", [1, 2, 30]), ("write_note", [10, 20, 30])]
)
def test_interrupted_update_is_atomic_and_leaves_no_orphan_data(
    spark, table, step, expected
):
    with stopped_after(files, step):
        table.update(["2025-05-01", "2025-06-01"], times_ten)
    table.update(["undated"], times_ten)
    assert collect_amounts(table.read()) == expected
    assert collect_amounts(spark.read.parquet(table.path)) == expected


def test_stale_files_from_previous_run_are_ignored_but_not_deleted(table, monkeypatch):
    previous_files = list_data_files(table.path)
    monkeypatch.delitem(tables._write_registry, table.path)
    table.update(table.periods(), times_ten)
    assert collect_amounts(table.read()) == [10, 20, 30]
    assert previous_files <= list_data_files(table.path)


def test_truncated_manifest_falls_back_to_previous_version(table):
    with stopped_after(files, "write_note"):
        table.update(table.periods(), times_ten)
    manifest = max(
        Path(table.path).glob("_note-*"), key=lambda path: path.stat().st_mtime
    )
    files.write_note(table.spark, str(manifest), manifest.read_text()[:20])
    assert collect_amounts(table.read()) == [1, 2, 3]


def test_append_is_idempotent_per_batch_id(spark, tmp_path, frame):
    table = Table(spark, f"{tmp_path}/log", SCHEMA, dated_by="day")
    table.append(frame((MAY, 1), (JUNE, 2)), batch_id=0)
    for _ in range(2):
        table.append(frame((JUNE, 3)), batch_id=1)
    assert collect_amounts(table.read()) == [1, 2, 3]
    assert collect_amounts(table.read(["2025-06-01", "2030-01-01"])) == [2, 3]


def test_append_compacts_accumulated_folders(spark, tmp_path, frame, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 3)
    table = Table(spark, f"{tmp_path}/log", SCHEMA, dated_by="day")
    table.append(frame((MAY, 0)), batch_id=0)
    for batch_id in range(1, 11):
        table.append(frame((JUNE, batch_id)), batch_id)
    assert collect_amounts(table.read()) == list(range(11))
    assert len(list_partition_files(table, "2025-06-01")) == 2


def test_update_is_idempotent_per_batch_id(spark, tmp_path, frame):
    state = Table(
        spark, f"{tmp_path}/state", SCHEMA, bucketed_by=("amount",), buckets=4
    )
    for batch_id in (0, 0, 1, 2, 2):
        batch_df = frame((MAY, batch_id))
        state.update(state.periods_of(batch_df), batch_df.union, batch_id)
    assert collect_amounts(state.read()) == [0, 1, 2]


def test_materialise_writes_to_shared_folder(spark):
    paths = materialise(spark.range(3)).inputFiles()
    assert paths
    assert all(get_shared_folder(spark).removeprefix("file:") in path for path in paths)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_iterative_materialisation_reuses_two_paths(spark):
    df, paths = spark.range(3), list(islice(alternating_paths(spark), 5))
    for path in paths:
        df = materialise(df.withColumn("id", col("id") * 2), path)
    assert sorted(row.id for row in df.collect()) == [0, 32, 64]
    assert len(set(paths)) == 2


def test_partition_affects_only_partitions_with_shared_keys(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, dated_by="day")
    january, march, april = (date(2025, month, 1) for month in (1, 3, 4))
    table.replace(frame((MAY, 1), (JUNE, 2), (JUNE, None)))
    incoming_df = frame(
        (january, 3), (january, None), (march, 1), (march, 3), (april, None)
    )
    assert list(table.periods_reached(incoming_df, "amount").items()) == [
        ("2025-01-01", ["2025-01-01"]),
        ("2025-03-01", ["2025-01-01", "2025-03-01", "2025-05-01"]),
        ("2025-04-01", ["2025-04-01"]),
    ]
