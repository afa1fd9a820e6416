"""Base class for streaming jobs: file sources, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.sources.feeds import TRANSACTIONS, Feed
from tillwatch.sources.landing import get_landing_schema
from tillwatch.storage.scratch import materialise

# Default number of buckets for a job's state. A very large retail estate needs thousands.
STATE_BUCKETS = 16


class StreamJob(ABC):
    """A job that stores its tables and checkpoints in one folder and resumes from it on restart.

    Spark replays a batch if the job stopped before committing it, so each job processes batches
    idempotently.
    """

    feeds: ClassVar[tuple[Feed, ...]] = (TRANSACTIONS,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *raw_streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return stream writers keyed by query name, given one raw stream per feed in ``feeds``."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries on the Parquet files in ``<landing_dir>/<feed name>``.

        With a trigger ``interval`` such as ``"5 minutes"``, the queries keep polling for new files.
        Without one, they process all available files and terminate.
        """
        streams = [
            self._arrivals(landing_dir, feed, max_files_per_batch)
            for feed in self.feeds
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in self.writers(*streams).items()
        ]

    def run(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> None:
        """Call ``start`` and await termination. If one query fails, stop the others and raise."""
        queries = self.start(landing_dir, interval, max_files_per_batch)
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    def _materialise(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise ``df`` to a path the next batch overwrites, so files do not accumulate."""
        return materialise(df, f"{self.folder}/work/{name}")

    def _arrivals(
        self, landing_dir: str, feed: Feed, max_files_per_batch: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(get_landing_schema(feed))
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(f"{landing_dir}/{feed.name}")
