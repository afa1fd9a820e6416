"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tillwatch.storage.tables import Table

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_after(owner: object, method: str, calls: int = 1) -> Iterator[None]:
    """Inject a failure once ``method`` completes ``calls`` calls, and expect the block to raise."""
    original = getattr(owner, method)
    counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, failing_wrapper)
        yield


def list_data_files(directory: str | Path) -> set[Path]:
    """Return the data files under a directory. File names change on every rewrite."""
    return set(Path(directory).rglob("part-*"))


def list_partition_files(table: Table, period: str) -> set[Path]:
    """Return the data files in a table's ``period`` partition, asserting that there are some."""
    files = {
        path
        for path in list_data_files(table.path)
        if path.parent.name == f"period={period}"
    }
    assert files
    return files
