"""Streaming alerts for cashiers who repeatedly sell a category without ever checking ID."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, row_number, when
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.parsing import parse_text
from tillwatch.operators.joins import salted_join
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    CASHIER_CATEGORY_KEYS,
    all_not_null,
)
from tillwatch.sources.feeds import TRANSACTIONS
from tillwatch.storage.scratch import cached
from tillwatch.storage.tables import Table
from tillwatch.streaming.job import STATE_BUCKETS, StreamJob

_STATE_SCHEMA = (
    "store_number string, user_id string, category string,"
    " received_at timestamp_ntz, transactions bigint,"
    " first_unchecked_at timestamp_ntz, cleared_at timestamp_ntz,"
    " alerted_at timestamp_ntz, transactions_at_alert bigint"
)
_ALERT_COLUMNS = ("alerted_at", "transactions_at_alert")


class ZeroCheckAlerts(StreamJob):
    """Alerts once per cashier and category, and records when their first ID check clears it.

    The alert timestamp is the arrival time at which they reach ``min_transactions`` sales, with at
    least one known to be unchecked and none checked. Batches must be in ``received_at`` order, but
    rows with equal timestamps may span batches. Order within a batch does not matter.

    State is bucketed by shop and user, and each batch rewrites only the buckets of its cashiers.
    ``buckets`` must not change for an existing folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_transactions: int = 15,
        buckets: int = STATE_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self._min_transactions = min_transactions
        self._sellers = Table(
            spark,
            f"{folder}/zero_checks",
            _STATE_SCHEMA,
            bucketed_by=CASHIER_KEYS,
            buckets=buckets,
        )

    def alerts(self) -> DataFrame:
        """Return one row for each cashier and category that has ever triggered an alert."""
        alerts_df = self._sellers.read().filter(all_not_null("alerted_at"))
        category = parse_text(col("category")).alias("category")
        return alerts_df.select(*CASHIER_KEYS, category, *_ALERT_COLUMNS, "cleared_at")

    def writers(self, uploads_df: DataFrame) -> dict[str, DataStreamWriter]:
        received_at = col("received_at")
        is_checked = col("id_check_complete")
        sales_df = (
            TRANSACTIONS.typed(uploads_df, received_at)
            .filter(all_not_null(*CASHIER_KEYS))
            .select(
                *CASHIER_KEYS,
                # Null join keys never match, so use "", which is never a parsed category.
                coalesce("category", lit("")).alias("category"),
                received_at,
                lit(1).alias("transactions"),
                when(~is_checked, received_at).alias("first_unchecked_at"),
                when(is_checked, received_at).alias("cleared_at"),
            )
        )
        return {"zero_checks": sales_df.writeStream.foreachBatch(self._take_in)}

    def _take_in(self, sales_df: DataFrame, batch_id: int) -> None:
        with cached(sales_df):
            affected_buckets = self._sellers.periods_of(sales_df)
            self._sellers.update(
                affected_buckets,
                lambda state_df: self._advance(state_df, sales_df),
                batch_id,
            )

    def _advance(self, state_df: DataFrame, sales_df: DataFrame) -> DataFrame:
        """Merge new sales into the state, treating each state row as one pre-aggregated arrival."""
        # More rows with the latest timestamp may follow, so re-evaluate any alert raised then.
        is_final = col("alerted_at") < col("received_at")
        state_df = state_df.withColumns(
            {name: when(is_final, col(name)) for name in _ALERT_COLUMNS}
        )
        arrivals_df = state_df.unionByName(sales_df, allowMissingColumns=True)
        totals_df = self._materialise(
            _aggregate_state(arrivals_df), "zero_check_totals"
        )
        new_alerts_df = _find_new_alerts(arrivals_df, totals_df, self._min_transactions)
        new_state_df = _aggregate_state(
            totals_df.unionByName(new_alerts_df, allowMissingColumns=True)
        )
        return self._sellers.clustered(new_state_df)


def _aggregate_state(arrivals_df: DataFrame) -> DataFrame:
    """Aggregate to one state row per cashier and category."""
    min_columns = ("first_unchecked_at", "cleared_at", *_ALERT_COLUMNS)
    return arrivals_df.groupBy(*CASHIER_CATEGORY_KEYS).agg(
        F.max("received_at").alias("received_at"),
        F.sum("transactions").alias("transactions"),
        *(F.min(name).alias(name) for name in min_columns),
    )


def _find_new_alerts(
    arrivals_df: DataFrame, totals_df: DataFrame, threshold: int
) -> DataFrame:
    """Return the time and sale count at which each key without an alert reached ``threshold``."""
    key_columns = list(CASHIER_CATEGORY_KEYS)
    is_eligible = all_not_null("first_unchecked_at") & (
        col("transactions") >= threshold
    )
    candidates_df = totals_df.filter(is_eligible & ~all_not_null("alerted_at"))
    candidate_sales_df = salted_join(
        arrivals_df.select(*key_columns, "received_at", "transactions"),
        candidates_df.select(*key_columns, "first_unchecked_at", "cleared_at"),
        key_columns,
        "inner",
    )
    # An alert cannot fire before the first unchecked sale, so earlier sales count from that time.
    effective_at = greatest("received_at", "first_unchecked_at")
    arrival_window = Window.partitionBy(*key_columns).orderBy("moment")
    return (
        candidate_sales_df.filter(
            ~all_not_null("cleared_at") | (effective_at < col("cleared_at"))
        )
        .groupBy(*key_columns, effective_at.alias("moment"))
        .agg(F.sum("transactions").alias("transactions"))
        # At most ``threshold`` timestamps are needed per key, so each task can drop the rest early.
        .withColumn("place", row_number().over(arrival_window))
        .filter(col("place") <= threshold)
        .withColumn("so_far", F.sum("transactions").over(arrival_window))
        .filter(col("so_far") >= threshold)
        .groupBy(*key_columns)
        .agg(
            F.min("moment").alias("alerted_at"),
            F.min("so_far").alias("transactions_at_alert"),
        )
    )
