"""Tests for the CSV-to-CSV refresh, using Python's csv module to write inputs and read exports."""

import csv
from pathlib import Path

import pytest

from tests.compare import run_sql
from tests.faults import list_data_files
from tests.records import make_audit, make_sale, make_sales, make_shop, write_csv_inputs
from tillwatch.definitions import build_definition_sql
from tillwatch.sources.csv_files import read_feed
from tillwatch.sources.feeds import SHOPS, TRANSACTIONS

EXPORTS = (
    "training_flags",
    "recent_test_purchase_fails",
    "shop_overall_performance",
    "test_purchases_processed",
)

# Synthetic names that are hard to round-trip through CSV.
CSV_EDGE_CASES = [
    ' "Old" Mill, East\\West ',
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "NULL",
    "清酒 🎉",
    '"',
    "\\",
]

RECORDS = {
    "shops": [make_shop("1", name) for name in CSV_EDGE_CASES]
    + [make_shop("2"), make_shop("002"), make_shop(None)],
    "transactions": [
        *make_sales("ann", 1, 2000),
        *make_sales("bo", 0, 15, category="knives, blades", store="2"),
        *make_sales(None, 6, 12, store="999"),
        make_sale(store="", day=None, time="", checked=None),
    ],
    "audits": [
        make_audit("bo", category=name, day="2025-06-01") for name in CSV_EDGE_CASES
    ]
    + [
        make_audit(store="2", day="2025-03-30", time="01:30", passed="Y"),
        make_audit(time=None, passed=""),
    ],
}

HEADER = ",".join(TRANSACTIONS.fields)
VALID_CSV_LINE = "R1,7,2025-06-30,12:00,ann,wine,y,y"


def read_export(output_dir: Path, name: str) -> tuple[list[str], list[list[str]]]:
    """Return an export's header and sorted rows. Every part file must have the same header."""
    headers, rows = set(), []
    for part_file in list_data_files(output_dir / "exports" / name):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *part_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += part_rows
    (header,) = headers
    return list(header), sorted(rows)


def as_text(value) -> str:
    return (
        ""
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def assert_exports_match(output_dir: Path, data_dir: str) -> None:
    for name in EXPORTS:
        columns, rows = run_sql(data_dir, build_definition_sql(name))
        assert read_export(output_dir, name) == (
            columns,
            sorted([*map(as_text, row)] for row in rows),
        )


def test_quote_validation_allows_fields_spanning_input_splits(
    spark, settings, tmp_path
):
    settings(
        {"spark.sql.files.maxPartitionBytes": 64, "spark.sql.files.openCostInBytes": 0}
    )
    names = ['a,"b"\n' * count + "end" for count in range(20)]
    write_csv_inputs(tmp_path, shops=[make_shop("1", name) for name in names])
    shops_df = read_feed(
        spark, f"{tmp_path}/shop_dimensions.csv", SHOPS, multiline=True
    )
    assert [row.shop_name for row in shops_df.collect()] == names
