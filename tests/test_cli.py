"""Tests for the CLI, run in-process with the test Spark session."""

import pyarrow.parquet as pq
import pytest

from tests.records import (
    make_amendment,
    make_audit,
    write_landing_folder,
    make_sale,
    make_sales,
    make_shop,
    write_csv_inputs,
)
from tillwatch.cli import main
from tillwatch.session import start_session


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a command, asserts success and collects its result rows."""

    def run_command(*args) -> list:
        result_path = tmp_path_factory.mktemp("result") / "rows"
        assert main([*map(str, args), "--save", str(result_path)]) == 0
        return spark.read.parquet(str(result_path)).collect()

    return run_command


def test_stages_run_individually_with_shared_output_dir(run, tmp_path):
    rows = make_sales("ann", 0, 3) + [make_sale("bo", ref="R1")]
    input_dir = write_csv_inputs(tmp_path / "in", rows, [make_audit()], [make_shop()])
    output_args = ["--output", str(tmp_path / "out")]
    assert ("transactions", 4) in run("load", "--input", input_dir, *output_args)
    assert run("signals", *output_args, "--set", "min_transactions=2") == [
        (1, 0, 1, 0, 2)
    ]

    amendments_dir = write_landing_folder(
        tmp_path / "landed", amendments=[make_amendment(1, "void", "R1")]
    )
    assert main(["amend", "--data", amendments_dir, *output_args]) == 0
    assert run("sql", "SELECT user_id FROM training_flags", *output_args) == [("ann",)]
    assert {column.row_count for column in run("export", *output_args)} == {1}


def test_amend_reuses_store_width_from_load(run, tmp_path):
    input_dir = write_csv_inputs(tmp_path / "in", [make_sale(store="1234")])
    output_args = ["--output", str(tmp_path / "out")]
    run("load", "--input", input_dir, "--store-width", 5, *output_args)
    amendments_dir = write_landing_folder(
        tmp_path / "landed",
        amendments=[make_amendment(1, "upsert", "R1", store="1234")],
    )
    assert main(["amend", "--data", amendments_dir, *output_args]) == 0
    assert (
        run("sql", "SELECT store_number FROM transactions", *output_args)
        == [("01234",)] * 2
    )


def test_refresh_prints_counts_or_reports_failure(spark, tmp_path, capsys, caplog):
    args = ["refresh", "--input", str(tmp_path), "--output", str(tmp_path / "out")]
    write_csv_inputs(tmp_path, [make_sale()], [make_audit()], [make_shop()])
    assert main(args) == 0
    assert "total_users" in capsys.readouterr().out
    write_csv_inputs(tmp_path, [make_sale(time="noon")], [make_audit()], [make_shop()])
    assert main(args) == 1
    assert "Unreadable transaction_time" in caplog.text


def test_report_accepts_only_supported_settings(run, tmp_path, caplog):
    data_dir = write_landing_folder(
        tmp_path, [make_sale(time="10:00"), make_sale(time="12:00")]
    )
    report_args = ["report", "cashier_shifts", "--data", data_dir]
    assert len(run(*report_args)) == 1
    assert len(run(*report_args, "--set", "gap_hours=1.5")) == 2
    assert main([*report_args, "--set", "lookback_days=30"]) == 1
    assert "no setting called lookback_days" in caplog.text


def test_deployment_config_overrides_tuning_defaults(settings):
    settings({"spark.sql.maxConcurrentOutputFileWriters": "3"})
    assert start_session().conf.get("spark.sql.maxConcurrentOutputFileWriters") == "3"


def test_scan_reads_csv_directory(run, tmp_path):
    input_dir = write_csv_inputs(
        tmp_path, [make_sale("ann"), make_sale("bo")], [make_audit("cy")]
    )
    assert sorted(
        row.user_id for row in run("scan", "till_transactions", input_dir)
    ) == ["ann", "bo"]


def test_stream_ingests_all_files_in_micro_batches(spark, tmp_path):
    transactions = pq.read_table(
        write_landing_folder(tmp_path / "landed", [make_sale()])
        + "/till_transactions.parquet"
    )
    (tmp_path / "till_transactions").mkdir()
    for i in range(3):
        pq.write_table(transactions, tmp_path / "till_transactions" / f"{i}.parquet")
    path_args = ["--inbox", str(tmp_path), "--output", str(tmp_path / "out")]
    assert main(["stream", "ingest", *path_args, "--max-files-per-batch", "1"]) == 0
    ingested_rows = spark.read.parquet(f"{tmp_path}/out/transactions").collect()
    assert sorted(row.version for row in ingested_rows) == [0, 1, 2]
