"""Persistent Parquet tables with atomic commits, so that any step can be safely retried.

A commit writes its rows once, to an unused ``version=<n>`` folder, and then updates a small
manifest that lists the active folders. A job that fails at any point therefore leaves either the
old data or the new data. A table supports only one writer at a time.

Superseded folders written by this run are cleared immediately. Those from earlier runs remain until
a later commit reuses their version number, so only the manifest identifies the current data.
"""

import json
import posixpath
from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import count
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sort_array,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.session import (
    DEFAULT_SETTINGS,
    MAX_OPEN_WRITERS_KEY,
    default_setting,
    compute_num_tasks,
)
from tillwatch.storage import files

UNDATED_PERIOD = "undated"
UNPARTITIONED_PERIOD = "all"
# Compact a partition's appended folders once this many are at the same compaction level.
FOLDERS_PER_MERGE = 8
# A task buffers up to one row group in memory per open file.
ROW_GROUP_BYTES = 8 * 1024 * 1024

# Maps each period to its folders, as (version, compaction level). The level counts past merges.
_FoldersByPeriod = dict[str, list[tuple[int, int]]]

# Maps each table path to the folders written by this run.
_write_registry: dict[str, set[str]] = defaultdict(set)


class DayCount(NamedTuple):
    """The row count and partition for one date, which may be null."""

    day: date | None
    period: str
    size: int


@dataclass(frozen=True)
class _Manifest:
    """A snapshot of a table's state as of commit number ``change``."""

    change: int = 0
    batch: int = -1
    folders: _FoldersByPeriod = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A table partitioned by *period*, so that jobs can read or rewrite individual partitions.

    Attributes:
        dated_by: The date or timestamp column to partition by. Each partition is named after the
            first day of its period. Rows with a null date go to the ``undated`` partition.
        period: The partition granularity.
        in_date_order: Whether files are sorted by date, so that ``read_days_of`` can skip pages.
        bucketed_by: Columns hashed into ``buckets`` partitions when ``dated_by`` is not set.
            If neither is set, there is a single partition, ``all``.
    """

    spark: SparkSession
    path: str
    schema: str
    dated_by: str | None = None
    period: Literal["day", "week", "month"] = "month"
    in_date_order: bool = False
    bucketed_by: tuple[str, ...] = ()
    buckets: int = 1

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._note().change > 0

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._note().batch

    def periods(self) -> list[str]:
        """Return the non-empty partitions, sorted."""
        return sorted(self._note().folders)

    def periods_of(self, rows: DataFrame) -> list[str]:
        """Collect the partitions of ``rows``. The date range or bucket count bounds the result."""
        return sorted(
            row[0] for row in rows.select(self._period()).distinct().collect()
        )

    def day_counts(self, rows: DataFrame) -> list[DayCount]:
        """Count ``rows`` per date in one pass, for reuse by ``read_days_of`` and ``dealt``."""
        counts_df = (
            rows.groupBy(self.dated_by)
            .count()
            .select(self.dated_by, self._period(), "count")
        )
        return [DayCount(*row) for row in counts_df.collect()]

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance shuffled rows by period to avoid writing many small files.

        Spark splits any partition that is too large for one task.
        """
        return (
            rows.withColumn("period", self._period())
            .hint("rebalance", "period")
            .drop("period")
        )

    def dealt(self, rows: DataFrame, like: DataFrame | list[DayCount]) -> DataFrame:
        """Repartition ``rows`` evenly across tasks in period order, adding a ``task`` ID column.

        Rows with equal values in the table's columns are co-located, so grouping by those columns
        and ``task`` needs no further shuffle, and neither does writing the result. Tasks are sized
        from the per-period row counts of ``like``. Pass its ``day_counts`` instead to save a scan.
        """
        range_entries, total_rows = [], 0
        for period, size in sorted(self._period_sizes(like).items()):
            range_entries += [
                lit(period),
                lit([total_rows, size]).cast("array<bigint>"),
            ]
            total_rows += size
        if not total_rows:
            return rows.withColumn("task", lit(0))
        row_range = create_map(*range_entries)[self._period()]
        num_tasks = compute_num_tasks(self.spark, total_rows)
        position = row_range[0] + pmod(
            xxhash64(*StructType.fromDDL(self.schema).names), row_range[1]
        )
        task_id = coalesce((position * num_tasks / total_rows).cast("int"), lit(0))
        return rows.withColumn("task", task_id).repartitionById(num_tasks, "task")

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table. Empty if nothing has been written."""
        folders = self._note().folders
        return self._scan(
            {p: folders[p] for p in folders if periods is None or p in periods}
        )

    def read_days_of(self, rows: DataFrame | list[DayCount]) -> DataFrame:
        """Read the stored rows whose date appears in ``rows``, using null-safe matching.

        Pass precomputed ``day_counts`` instead of a DataFrame to save a scan.
        """
        date_col = col(self.dated_by)
        day_counts = self.day_counts(rows) if isinstance(rows, DataFrame) else rows
        period_by_day = {day_count.day: day_count.period for day_count in day_counts}
        date_filter = date_col.isNull() | date_col.isin(set(period_by_day) - {None})
        return self.read(set(period_by_day.values())).filter(date_filter)

    def replace(self, rows: DataFrame, periods: Collection[str] | None = None) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        If computing ``rows`` fails, the table is left unchanged.
        """
        folders = self._note().folders
        retained = (
            {}
            if periods is None
            else {p: folders[p] for p in folders if p not in periods}
        )
        self._write(rows, retained)

    def update(
        self,
        periods: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``transform``. Idempotent per ``batch_id``."""
        manifest = self._note()
        if periods and (batch_id is None or batch_id > manifest.batch):
            retained = {
                p: entries
                for p, entries in manifest.folders.items()
                if p not in periods
            }
            self._write(transform(self.read(periods)), retained, batch_id)

    def upsert(
        self, rows: DataFrame, key: str, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``rows``, using ``deduplicate`` to choose which row to keep for each key."""
        periods = self.periods_with_keys(rows, key)
        self.update(
            periods,
            lambda stored_df: self.clustered(deduplicate(stored_df.unionByName(rows))),
        )

    def periods_with_keys(self, rows: DataFrame, key: str) -> list[str]:
        """Return the partitions that ``rows`` belong to or that already hold any of their keys."""
        matched_df = self.read().join(rows.select(key).distinct(), key, "left_semi")
        return self.periods_of(matched_df.unionByName(rows, allowMissingColumns=True))

    def periods_reached(self, rows: DataFrame, key: str) -> dict[str, list[str]]:
        """Map each period of ``rows`` to the partitions it could affect when upserted in order.

        These are its own partition and any that may hold one of its keys by then. The stored keys
        are scanned once, regardless of the number of periods. Null keys never match.
        """
        incoming_keys_df = rows.select(key, self._period().alias("added"))
        stored_keys_df = self.read().select(key, self._period().alias("held"))
        key_periods_df = (
            incoming_keys_df.unionByName(stored_keys_df, allowMissingColumns=True)
            .groupBy(key, when(isnull(key), col("added")))
            .agg(*(collect_set(name).alias(name) for name in ("added", "held")))
            .withColumn("period", explode("added"))
        )
        affected_periods = concat(
            "held", F.filter("added", lambda period: period <= col("period"))
        )
        grouped = key_periods_df.select(
            "period", explode(affected_periods).alias("reached")
        ).groupBy("period")
        return dict(sorted(grouped.agg(sort_array(collect_set("reached"))).collect()))

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append a batch unless it has already been committed. Batch IDs must increase.

        Folders are compacted as they accumulate, applying ``compact`` to their rows. After ``n``
        batches a partition has about ``log n`` folders, and a row has been written that many times.
        """
        manifest = self._note()
        if batch_id > manifest.batch:
            self._write(rows, manifest.folders, batch_id)
        for level in count():
            folders = self._note().folders
            at_level = {
                p: [f for f in entries if f[1] == level]
                for p, entries in folders.items()
            }
            to_compact = {
                p: entries
                for p, entries in at_level.items()
                if len(entries) >= FOLDERS_PER_MERGE
            }
            if not to_compact:
                return
            retained = {
                p: [f for f in entries if f not in to_compact.get(p, ())]
                for p, entries in folders.items()
            }
            self._write(
                self.clustered(compact(self._scan(to_compact))),
                retained,
                merges=level + 1,
            )

    def _write(
        self,
        rows: DataFrame,
        retained: _FoldersByPeriod,
        batch_id: int | None = None,
        merges: int = 0,
    ) -> None:
        """Write ``rows`` to an unused version and commit it along with the ``retained`` folders."""
        manifest = self._note()
        active_versions = _get_versions(manifest.folders)
        version = next(
            candidate for candidate in count() if candidate not in active_versions
        )
        target_path = f"{self.path}/version={version}"
        schema = StructType.fromDDL(self.schema)
        rows = (
            rows.select(*schema.names).to(schema).withColumn("period", self._period())
        )
        self._write_periods(rows, target_path)

        folders = {
            period: list(entries) for period, entries in retained.items() if entries
        }
        for name in files.children(self.spark, target_path):
            if name.startswith("period="):
                folders.setdefault(name.removeprefix("period="), []).append(
                    (version, merges)
                )
                _write_registry[self.path].add(f"version={version}/{name}")
        self._switch(
            _Manifest(
                manifest.change + 1,
                manifest.batch if batch_id is None else batch_id,
                folders,
            )
        )
        self._empty_own_except(set(_names(folders)))

    def _write_periods(self, rows: DataFrame, target_path: str) -> None:
        """Write rows by period. Unless date-sorted, use concurrent writers to skip Spark's sort."""
        if self.in_date_order:
            rows = rows.sortWithinPartitions("period", self.dated_by)
        writer = (
            rows.write.partitionBy("period")
            .options(**_STATIC_OVERWRITE_OPTIONS)
            .mode("overwrite")
        )
        if self.in_date_order:
            writer.parquet(target_path)
        else:
            with default_setting(
                rows.sparkSession,
                MAX_OPEN_WRITERS_KEY,
                DEFAULT_SETTINGS[MAX_OPEN_WRITERS_KEY],
            ):
                writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                    target_path
                )

    def _empty_own_except(self, active_folders: set[str]) -> None:
        """Clear the stale folders written by this run, or their whole version if it is unused."""
        active_version_dirs = {posixpath.dirname(name) for name in active_folders}
        stale = {
            (posixpath.dirname(name), name)
            for name in _write_registry[self.path] - active_folders
        }
        _write_registry[self.path] &= active_folders
        empty_df = self.spark.range(0).withColumn("period", lit(UNPARTITIONED_PERIOD))

        def clear_folder(name: str) -> None:
            writer = empty_df.write.partitionBy("period").options(
                **_STATIC_OVERWRITE_OPTIONS
            )
            writer.parquet(f"{self.path}/{name}", "overwrite")

        with ThreadPoolExecutor(8) as pool:
            list(
                pool.map(
                    clear_folder,
                    {
                        name if parent in active_version_dirs else parent
                        for parent, name in stale
                    },
                )
            )

    def _switch(self, manifest: _Manifest) -> None:
        """Commit a manifest. Two files alternate, so a partial write leaves the other in effect."""
        path = f"{self.path}/_note-{manifest.change % 2}.json"
        files.write_note(self.spark, path, json.dumps(asdict(manifest)))

    def _note(self) -> _Manifest:
        manifests = [_Manifest()]
        for slot in range(2):
            text = files.read_text(self.spark, f"{self.path}/_note-{slot}.json")
            with suppress(json.JSONDecodeError):
                manifests.append(_Manifest(**json.loads(text)))
        return max(manifests, key=lambda manifest: manifest.change)

    def _scan(self, folders: _FoldersByPeriod) -> DataFrame:
        if paths := [f"{self.path}/{name}" for name in _names(folders)]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        null_array = lit(None).cast(f"array<struct<{self.schema}>>")
        return self.spark.range(0).select(inline(null_array))

    def _period_sizes(self, rows: DataFrame | list[DayCount]) -> dict[str, int]:
        if isinstance(rows, DataFrame):
            return dict(rows.groupBy(self._period()).count().collect())
        sizes = Counter()
        for day_count in rows:
            sizes[day_count.period] += day_count.size
        return sizes

    def _period(self) -> Column:
        if self.dated_by:
            date_col = col(self.dated_by).cast("date")
            period_start = (
                date_col if self.period == "day" else trunc(date_col, self.period)
            )
            return coalesce(period_start.cast("string"), lit(UNDATED_PERIOD))
        if self.bucketed_by:
            return pmod(xxhash64(*self.bucketed_by), lit(self.buckets)).cast("string")
        return lit(UNPARTITIONED_PERIOD)


# Dynamic partition overwrite would leave behind partitions from an interrupted write.
_STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static"}


def _get_versions(folders: _FoldersByPeriod) -> set[int]:
    return {version for entries in folders.values() for version, _ in entries}


def _names(folders: _FoldersByPeriod) -> list[str]:
    return [
        f"version={version}/period={p}"
        for p, entries in folders.items()
        for version, _ in entries
    ]
