"""Update the training flags as sales and audit reports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.operators import history, signals
from tillwatch.operators.tallies import get_latest_date, aggregate_sales
from tillwatch.sources.feeds import AUDITS, TRANSACTIONS
from tillwatch.storage.tables import Table
from tillwatch.streaming.job import STATE_BUCKETS, StreamJob
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


class LiveTrainingFlags(StreamJob):
    """Maintains aggregates of both feeds and recomputes every cashier's flags after each batch.

    The aggregates have one row per cashier and category and one per day with a recent audit
    failure, never one per sale. Aggregates and cashier profiles are bucketed by user, and a batch
    rewrites only the buckets containing its users. ``buckets`` must not change for a given folder.
    All flags are recomputed because any batch can shift the cutoffs or expire old failures.

    Attributes:
        flags: The training flags computed from all data received so far.
    """

    feeds = (TRANSACTIONS, AUDITS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        buckets: int = STATE_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        bucket_spec = {"bucketed_by": ("user_id",), "buckets": buckets}
        self._thresholds = thresholds
        self._history = Table(
            spark, f"{folder}/state/history", history.SCHEMA, **bucket_spec
        )
        self._profiles = Table(
            spark, f"{folder}/state/profiles", signals.PROFILE_SCHEMA, **bucket_spec
        )
        self.flags = Table(spark, f"{folder}/live_training_flags", signals.FLAGS_SCHEMA)

    def writers(
        self, raw_sales: DataFrame, raw_audits: DataFrame
    ) -> dict[str, DataStreamWriter]:
        events = history.build_events(
            TRANSACTIONS.typed(raw_sales), AUDITS.typed(raw_audits)
        )
        return {"flags": events.writeStream.foreachBatch(self._take_in)}

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        batch_counts = self._materialise(
            aggregate_sales(events, *history.KEY_COLUMNS), "arrived"
        )
        affected_buckets = self._history.periods_of(batch_counts)
        latest_date = get_latest_date(self._profiles.read(), "last_date")

        def merge_batch(existing: DataFrame) -> DataFrame:
            merged = history.merge_histories(existing, batch_counts)
            unexpired = history.without_expired(merged, latest_date, self._thresholds)
            return self._history.clustered(unexpired)

        self._history.update(affected_buckets, merge_batch, batch_id)
        category_counts = history.get_category_counts(
            self._history.read(affected_buckets)
        )
        profiles = signals.build_cashier_profiles(category_counts, self._thresholds)
        self._profiles.replace(self._profiles.clustered(profiles), affected_buckets)
        profiles = self._profiles.read()
        fail_counts = history.get_fail_counts(self._history.read())
        self.flags.replace(
            signals.compute_flags_from_profiles(profiles, fail_counts, self._thresholds)
        )
