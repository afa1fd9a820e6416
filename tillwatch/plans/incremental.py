"""Refresh the training flags incrementally from monthly batches, without rereading earlier sales."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.clock import month_start
from tillwatch.operators import history, reviews, signals
from tillwatch.operators.tallies import sum_or_zero
from tillwatch.storage.scratch import materialise
from tillwatch.storage.tables import Table
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

_LOG_FIELDS = (
    "new_transactions bigint, new_audits bigint, today date,"
    " check_rate_flags bigint, pass_rate_flags bigint, recent_fail_flags bigint,"
    " category_check_flags bigint, total_users bigint"
)


class IncrementalFlags:
    """Merges monthly batches into stored aggregates and recomputes every cashier's flags from them.

    All flags are recomputed because the cutoffs and the latest date change with each batch.

    Attributes:
        monthly_flags: A snapshot of the training flags after each ``batch_month``.
        log: One row per batch. It is written last and serves as the batch's commit marker.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        def make_monthly_table(name: str, fields: str) -> Table:
            return Table(
                spark, f"{folder}/{name}", f"batch_month date, {fields}", "batch_month"
            )

        self._thresholds = thresholds
        self._histories = make_monthly_table("state/history", history.SCHEMA)
        self.monthly_flags = make_monthly_table("training_flags", signals.FLAGS_SCHEMA)
        self.log = make_monthly_table("refresh_log", _LOG_FIELDS)

    def flags(self) -> DataFrame:
        """Return the cumulative training flags as of the latest committed batch."""
        return self.monthly_flags.read(self.log.periods()[-1:]).drop("batch_month")

    def catch_up(self, transactions: DataFrame, audits: DataFrame) -> None:
        """Given the full input history, process the latest logged month and all later months.

        That month may have been incomplete when it was logged. If the row counts show that an
        earlier month has also changed, the flags are rebuilt from the changed month onward.
        """
        if logged_months := self.log.periods():
            is_new = month_start("received_at") >= date.fromisoformat(logged_months[-1])
            self.apply(transactions.filter(is_new), audits.filter(is_new))
            logged_counts = (
                self.log.read()
                .agg(sum_or_zero("new_transactions"), sum_or_zero("new_audits"))
                .first()
            )
            if logged_counts == (transactions.count(), audits.count()):
                return
        self.apply(transactions, audits)

    def apply(self, transactions: DataFrame, audits: DataFrame) -> None:
        """Process all records received in one or more calendar months.

        A month already logged with the same row counts is skipped. If its counts differ, it is
        reprocessed from the preceding state, so the input must also include all later logged months.
        Multiple months are computed together, each using only the data received up to that month.
        """
        month = month_start("received_at").alias("batch_month")
        incoming_history = materialise(
            history.build_history(transactions, audits, month)
        )
        batch_stats = materialise(
            _compute_batch_stats(incoming_history, audits.select(month))
        )
        input_batches = sorted(batch_stats.collect())
        log_entries = sorted(self.log.read().collect())
        committed = {entry[:3] for entry in log_entries}
        start_month = next(
            (
                batch.batch_month
                for batch in input_batches
                if batch[:3] not in committed
            ),
            None,
        )
        if start_month is None:
            return
        input_batches = [
            batch for batch in input_batches if batch.batch_month >= start_month
        ]
        months = [batch.batch_month for batch in input_batches]
        if missing_months := {
            entry[0] for entry in log_entries if entry[0] > start_month
        } - set(months):
            raise ValueError(
                f"The arrivals of {start_month} changed, so offer {min(missing_months)} again too"
            )

        prior_entries = [
            entry for entry in log_entries if entry.batch_month < start_month
        ][-1:]
        latest_dates = [entry.today for entry in prior_entries] + [
            batch.last_date for batch in input_batches
        ]
        as_of_dates = list(accumulate(latest_dates, _max_date))[len(prior_entries) :]
        prior_state = self._histories.read(
            [entry.batch_month.isoformat() for entry in prior_entries]
        )
        combined_history = prior_state.unionByName(
            incoming_history.filter(col("batch_month") >= start_month)
        )
        self._refresh(
            combined_history,
            batch_stats.filter(col("batch_month") >= start_month),
            months,
            as_of_dates,
        )

    def _refresh(
        self,
        combined_history: DataFrame,
        batch_stats: DataFrame,
        months: list[date],
        as_of_dates: list,
    ) -> None:
        periods = [month.isoformat() for month in months]
        review = reviews.first_review_on_or_after(col("batch_month"), months)

        def write_and_reload(table: Table, df: DataFrame) -> DataFrame:
            monthly_df = df.withColumn(
                "batch_month", reviews.get_review_date(col("review"), months)
            )
            table.replace(table.clustered(monthly_df), periods)
            return table.read(periods).withColumn("review", review)

        combined_history = combined_history.withColumn("review", review)
        histories = write_and_reload(
            self._histories,
            reviews.build_cumulative_history(
                combined_history, as_of_dates, self._thresholds
            ),
        )
        flags = reviews.compute_flags_by_review(
            histories, as_of_dates, self._thresholds
        )
        flag_counts = (
            write_and_reload(self.monthly_flags, flags)
            .groupBy("batch_month")
            .agg(*signals.flag_count_aggs())
        )
        log_entries = batch_stats.join(flag_counts, "batch_month", "left").fillna(0)
        self.log.replace(
            log_entries.withColumn(
                "today", reviews.get_review_date(review, as_of_dates)
            ),
            periods,
        )


def _compute_batch_stats(incoming_history: DataFrame, audits: DataFrame) -> DataFrame:
    """Return the transaction count, audit count and latest sale date per ``batch_month``."""
    audit_counts = audits.withColumn("audits", lit(1))
    return (
        history.get_category_counts(incoming_history)
        .unionByName(audit_counts, allowMissingColumns=True)
        .groupBy("batch_month")
        .agg(
            sum_or_zero("transactions").alias("new_transactions"),
            sum_or_zero("audits").alias("new_audits"),
            F.max("last_date").alias("last_date"),
        )
    )


def _max_date(*days: date | None) -> date | None:
    return max(filter(None, days), default=None)
