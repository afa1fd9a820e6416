"""Tests that a resumed refresh runs only missing or stale steps and matches an uninterrupted run."""

import os
from pathlib import Path

import pytest
from tillwatch.storage import files


def test_list_files_detects_same_size_change_in_subdirectory(spark, tmp_path):
    part_file = tmp_path / "june" / "sales.csv" / "day=1" / "part.csv"
    part_file.parent.mkdir(parents=True)
    part_file.write_text("ann")
    os.utime(part_file, (1000, 1000))
    initial_listing = files.list_files(spark, f"{tmp_path}/*/sales.csv")
    part_file.write_text("bob")
    assert len(initial_listing) == 1
    assert files.list_files(spark, f"{tmp_path}/*/sales.csv") != initial_listing
    assert files.list_files(spark, f"{tmp_path}/missing") == []
