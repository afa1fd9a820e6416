"""Spark session setup and parallelism tuning."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Static configs, which must be set before the session starts.
STARTUP_SETTINGS = {
    # The iterative and monthly jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_OPEN_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Defaults that the deployment can override.
DEFAULT_SETTINGS = {
    # Lets a task write up to four years of monthly partitions concurrently, without sorting.
    MAX_OPEN_WRITERS_KEY: "48",
}

# Target rows per task for aggregations and sorts, which hold their rows in memory.
ROWS_PER_TASK = 500_000
# With Spark's default 4 MiB open cost, small files take up most tasks and large files share a few.
FILE_COST_BYTES = 128 * 1024

# Number of active ``default_setting`` contexts that rely on each config it has set.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = Lock()


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the deployment."""
    builder = SparkSession.builder.appName("tillwatch")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config, unless the deployment has already set it.

    If contexts overlap across threads, the config stays set until the last one exits.
    """
    key = spark, name
    with _conf_lock:
        is_managed = key in _conf_ref_counts or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _conf_ref_counts[key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _conf_lock:
                _conf_ref_counts[key] -= 1
                if not _conf_ref_counts[key]:
                    del _conf_ref_counts[key]
                    spark.conf.unset(name)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target parallelism. Core count alone understates a cluster that is scaling up."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def compute_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores, with at most ``ROWS_PER_TASK`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Count ``rows`` and temporarily size scan and shuffle partitions with ``compute_num_tasks``.

    By default a task reads up to 128 MiB of Parquet, which is millions of rows, and the shuffle
    partition count is fixed. This adds no shuffle, and Spark still coalesces small partitions.
    """
    spark = rows.sparkSession
    num_tasks = compute_num_tasks(spark, rows.count())
    settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.files.openCostInBytes": FILE_COST_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            num_tasks, get_parallelism(spark)
        ),
    }
    with ExitStack() as stack:
        if num_tasks > spark.sparkContext.defaultParallelism:
            for name, value in settings.items():
                stack.enter_context(default_setting(spark, name, str(value)))
        yield
