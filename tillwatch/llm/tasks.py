"""Helpers for running this package's array code in Spark tasks, on batches of bounded size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.arrays import Texts, batch_slices
from tillwatch.storage import files
from tillwatch.storage.scratch import materialise, make_scratch_folder

BATCH_BYTES = 1 << 19
ROW_BYTES = 512
VECTOR_BATCH_SIZE = 512
ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_configured_sessions = weakref.WeakSet()
# One entry per Python worker: the id of its most recent job step and that step's cached objects.
_worker_cache: dict[uuid.UUID | None, dict] = {None: {}}


def sanitise_text(column: str = "text") -> Column:
    """Normalise text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def kept_between_tasks(build: Callable[[str], object]) -> Callable[[str], object]:
    """Cache the results of ``build`` on each worker until it runs a task from a different step.

    Workers are reused across jobs, so an ordinary cache would hold memory through all later jobs.
    """

    @wraps(build)
    def cached_build(argument: str) -> object:
        (cache,) = _worker_cache.values()
        if (build, argument) not in cache:
            cache[build, argument] = build(argument)
        return cache[build, argument]

    return cached_build


def text_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows of about ``batch_bytes`` bytes, never splitting a text."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, batch_bytes
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., list],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create a UDF from ``func``, which returns one array per field of ``schema_ddl``.

    For each batch, ``func`` receives the first column as ``Texts`` and any others as Arrow arrays.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *other_columns = columns
        results = (
            func(
                Texts.of(texts[row_slice]),
                *(column[row_slice] for column in other_columns),
            )
            for row_slice in text_batch_slices(texts, batch_bytes)
        )
        batches = (pa.record_batch(result, schema=arrow_schema) for result in results)
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return make_arrow_udf(spark, apply, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: StructType | str
) -> Callable[..., Column]:
    """Create a UDF from a function that operates on Arrow arrays."""
    _configure_session(spark)
    step_id = uuid.uuid4()

    def apply(*columns: pa.Array) -> pa.Array:
        _switch_worker_cache(step_id)
        return func(*columns)

    return arrow_udf(apply, return_type)


def make_vector_udf(
    spark: SparkSession, score_func: Callable[[np.ndarray], np.ndarray]
) -> Callable[[Column], Column]:
    """Create a UDF over equal-length arrays from ``score_func``, which scores each matrix row."""

    def apply(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        batches = np.split(
            matrix, range(VECTOR_BATCH_SIZE, len(matrix), VECTOR_BATCH_SIZE)
        )
        return pa.array(np.concatenate([score_func(batch) for batch in batches]))

    return make_arrow_udf(spark, apply, "double")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema_ddl: str,
) -> DataFrame:
    """Map each partition with ``func``, which yields lists of arrays matching ``schema_ddl``."""
    _configure_session(df.sparkSession)
    step_id = uuid.uuid4()
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _switch_worker_cache(step_id)
        return (
            pa.record_batch(result, schema=arrow_schema) for result in func(batches)
        )

    return df.mapInArrow(apply, schema)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of a partition's record batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_column_batches(rows: Iterator[tuple]) -> Iterator[list]:
    """Buffer rows into columnar batches for ``map_batches``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if buffer_size >= ARROW_BATCH_BYTES:
            yield list(map(list, zip(*buffer)))
            buffer, buffer_size = [], 0
    if buffer:
        yield list(map(list, zip(*buffer)))


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> list[Row]:
    """Collect a deterministic, hash-based sample of at most ``max_rows`` rows for model fitting.

    Rows are pre-filtered so that the total sent by all tasks stays on the order of ``max_rows``.
    """
    sample_key = pmod(xxhash64(lit(seed), *df.columns), lit(1 << 53)) / (1 << 53)
    candidates_df = df.where(sample_key * df.count() < 2 * max_rows + 100)
    return candidates_df.orderBy(sample_key).limit(max_rows).collect()


def checkpoint_to_storage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``df`` to shared storage and clean up the shuffle files used to compute it.

    The result survives executor loss. Spark also knows its size and can split skewed joins against
    it, which it cannot do for a join against an aggregate that is still being computed.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialise(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _switch_worker_cache(step_id: uuid.UUID) -> None:
    if step_id not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[step_id] = {}
        pa.default_memory_pool().release_unused()


def _configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship the package to executors that may not have it."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    package = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it came from an archive that Spark has already distributed.
    if spark.sparkContext in _configured_sessions or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{make_scratch_folder(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _configured_sessions.add(spark.sparkContext)
