"""Scratch storage for intermediate results. Survives executor loss and is deleted on exit."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from tillwatch.storage import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, since a temporary folder is visible to one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint directory, deleted on application exit."""
    folder = f"{get_shared_folder(spark)}/tillwatch-{uuid.uuid4().hex}"
    return files.make_temporary_folder(spark, folder)


def alternating_paths(spark: SparkSession) -> Iterator[str]:
    """Alternate between two new scratch paths, for loops that read only the previous iteration.

    This keeps storage use constant regardless of the number of iterations.
    """
    folder = make_scratch_folder(spark)
    return cycle([f"{folder}/even", f"{folder}/odd"])


def materialise(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to ``path`` or a new scratch folder, and read it back.

    This truncates lineage like ``checkpoint()``. Parquet also allows column pruning and gives
    Spark accurate size statistics, so the result is broadcast only if it is small.
    """
    spark = rows.sparkSession
    path = path or f"{make_scratch_folder(spark)}/rows"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
