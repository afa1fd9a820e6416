"""Point-in-time training flags for a series of reviews, computed in a single job.

Reviews are indexed from 0 in the ``review`` column. Each includes the data of all earlier reviews.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lead, lit, sequence, size

from tillwatch.operators import history, signals
from tillwatch.operators.tallies import COUNT_COLUMNS, roll_up
from tillwatch.storage.scratch import materialise
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds


def get_review_date(review: Column, dates: Sequence[date | None]) -> Column:
    """Return the entry of ``dates`` at index ``review``, or null if it is out of range."""
    return get(lit(list(dates)).cast("array<date>"), review)


def first_review_on_or_after(day: Column, dates: Sequence[date]) -> Column:
    """Return the index of the first date on or after ``day``. ``dates`` must be ascending."""
    return size(F.filter(lit(list(dates)).cast("array<date>"), lambda d: d < day))


def build_cumulative_history(
    increments: DataFrame,
    as_of_dates: Sequence[date | None],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the cumulative ``history`` at each review from the per-``review`` increments.

    ``as_of_dates`` holds each review's latest sale date. Failed audits that have expired by that
    date are dropped.
    """
    review = col("review")
    running_window = Window.partitionBy(*history.KEY_COLUMNS).orderBy(review)
    window_cols = {name: F.sum(name).over(running_window) for name in COUNT_COLUMNS}
    window_cols["last_date"] = F.max("last_date").over(running_window)
    window_cols["changes_at"] = lead(review, default=len(as_of_dates)).over(
        running_window
    )
    in_range = increments.filter(review < len(as_of_dates)).repartition(
        *history.KEY_COLUMNS
    )
    return (
        roll_up(in_range, *history.KEY_COLUMNS, review)
        .withColumns(window_cols)
        .withColumn("review", explode(sequence(review, col("changes_at") - 1)))
        .drop("changes_at")
        .transform(
            history.without_expired, get_review_date(review, as_of_dates), thresholds
        )
    )


def compute_flags_by_review(
    histories: DataFrame,
    as_of_dates: Sequence[date | None],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the training flags per ``review`` from the output of ``build_cumulative_history``."""
    by = ["review"]
    profiles = signals.build_cashier_profiles(
        history.get_category_counts(histories), thresholds, by
    )
    today = get_review_date(col("review"), as_of_dates)
    fail_counts = history.get_fail_counts(histories)
    return signals.compute_flags_from_profiles(
        materialise(profiles), fail_counts, thresholds, by, today
    )
