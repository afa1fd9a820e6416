"""Match training sessions to raised signals and measure the effect of training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tillwatch.functions.clock import days_between
from tillwatch.operators import history, reviews, signals
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    aggregate_sales_high_cardinality,
    all_not_null,
    aggregate_audits,
    sum_or_zero,
)
from tillwatch.session import compute_num_tasks
from tillwatch.storage.scratch import materialise
from tillwatch.thresholds import DEFAULT_THRESHOLDS, Thresholds

_PERIODS = ("before", "after")
_COUNT_COLUMNS = ("transactions", "known", "checks", "test_purchases", "audit_passes")


def build_case_log(
    transactions: DataFrame,
    audits: DataFrame,
    sessions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one case per run of consecutive monthly reviews that raise a signal for a cashier.

    Each review is dated by the month's latest sale and covers all sales and audits up to that date.

    Columns:
        opened_on, closed_on: Dates of the run's first review and the review after its last, if any.
        days_open: Days from opening to closing, or to the latest review if the case is still open.
        trained_on: Date of the user's first session at any store, from the start of the month in
            which the case opened until it closed (or the latest review if still open).
    """
    dated_sales = transactions.filter(all_not_null("transaction_date"))
    month = trunc("transaction_date", "month").alias("month")
    monthly = materialise(history.build_history(dated_sales, audits, month))
    last_sale_dates = (
        monthly.filter(all_not_null("month")).groupBy("month").agg(F.max("last_date"))
    )
    review_dates = sorted(row[1] for row in last_sale_dates.collect())
    first_review = reviews.first_review_on_or_after(
        coalesce("last_date", "test_purchase_date"), review_dates
    )
    histories = reviews.build_cumulative_history(
        monthly.withColumn("review", first_review), review_dates, thresholds
    )

    raised_signals = [
        when(condition, name.removesuffix("_flags"))
        for name, condition in signals.signal_conditions().items()
    ]
    row_num = row_number().over(
        Window.partitionBy(*CASHIER_KEYS, "signal").orderBy("review")
    )
    cases = (
        reviews.compute_flags_by_review(histories, review_dates, thresholds)
        .filter(all_not_null(*CASHIER_KEYS))
        .withColumn("signal", explode(array_compact(array(*raised_signals))))
        # Gaps and islands: review index minus row number is constant within a consecutive run.
        .withColumn("run", col("review") - row_num)
        .groupBy(*CASHIER_KEYS, "signal", "run")
        .agg(
            reviews.get_review_date(F.min("review"), review_dates).alias("opened_on"),
            reviews.get_review_date(F.max("review") + 1, review_dates).alias(
                "closed_on"
            ),
        )
    )
    # The set has at most one entry per day, so it stays small even for a heavily shared login.
    session_dates = sessions.groupBy("user_id").agg(
        collect_set("session_date").alias("days")
    )
    end_date = coalesce(
        "closed_on", reviews.get_review_date(lit(len(review_dates) - 1), review_dates)
    )
    dates_in_case = F.filter(
        "days", lambda day: day.between(trunc("opened_on", "month"), end_date)
    )
    return cases.join(session_dates, "user_id", "left").select(
        *CASHIER_KEYS,
        "signal",
        "opened_on",
        "closed_on",
        days_between("opened_on", end_date).alias("days_open"),
        array_min(dates_in_case).alias("trained_on"),
    )


def training_effect(
    transactions: DataFrame,
    audits: DataFrame,
    sessions: DataFrame,
    window_days: int = 90,
) -> DataFrame:
    """Compare the cashier's rates over the ``window_days`` before and after each session.

    The effect is a difference-in-differences: the cashier's change minus the change among peers.
    Peers are users at the same store who have had no session at any store by the end of the
    post-session window.
    """
    sessions = sessions.filter(all_not_null("user_id", "session_date"))
    courses = sessions.filter(all_not_null("store_number")).select(
        *CASHIER_KEYS, "session_date", "course"
    )
    courses = materialise(courses.distinct())
    num_tasks = compute_num_tasks(transactions.sparkSession, transactions.count())
    sales = transactions.withColumn("day", unix_date("transaction_date"))
    sales = aggregate_sales_high_cardinality(
        sales, [*CASHIER_KEYS, "day"], num_tasks, together=CASHIER_KEYS
    )
    daily_audits = aggregate_audits(
        audits, *CASHIER_KEYS, unix_date("test_purchase_date").alias("day")
    )
    daily_counts = sales.unionByName(daily_audits, allowMissingColumns=True).select(
        *CASHIER_KEYS, "day", *_COUNT_COLUMNS
    )
    daily_counts = materialise(daily_counts).filter(all_not_null(*CASHIER_KEYS, "day"))

    # Rows per user are bounded by stores and dates, which limits skew from busy shared logins.
    session_keys = courses.drop("course").distinct()
    timeline = daily_counts.unionByName(
        session_keys, allowMissingColumns=True
    ).repartition(num_tasks, "user_id")
    peer_cutoff = (unix_date(F.min("session_date")) - window_days - 1).alias(
        "counts_until"
    )
    peers = timeline.join(
        sessions.groupBy("user_id").agg(peer_cutoff), "user_id", "left"
    )
    trainees = peers.filter(all_not_null("counts_until")).withColumn(
        "counts_until", lit(None).cast("int")
    )
    session_counts = courses
    for cohort, cohort_df, keys in (
        ("own", trainees, CASHIER_KEYS),
        ("peer", peers, ["store_number"]),
    ):
        window_counts = _sum_counts_around_sessions(
            cohort_df, keys, window_days
        ).withColumnRenamed("counts", cohort)
        session_counts = session_counts.join(window_counts, [*keys, "session_date"])

    def build_effect_columns(
        volume_name: str,
        count_col: str,
        rate_name: str,
        numerator: str,
        denominator: str,
    ) -> list[Column]:
        own_rates, peer_rates = (
            [
                try_divide(
                    f"{group}.{numerator}_{period}", f"{group}.{denominator}_{period}"
                )
                for period in _PERIODS
            ]
            for group in ("own", "peer")
        )
        effect = (own_rates[1] - own_rates[0]) - (peer_rates[1] - peer_rates[0])
        return [
            *(
                col(f"own.{count_col}_{period}").alias(f"{volume_name}_{period}")
                for period in _PERIODS
            ),
            *(
                rate.alias(f"{rate_name}_{period}")
                for rate, period in zip(own_rates, _PERIODS)
            ),
            *(
                rate.alias(f"peer_{rate_name}_{period}")
                for rate, period in zip(peer_rates, _PERIODS)
            ),
            effect.alias(f"{rate_name}_effect"),
        ]

    return session_counts.select(
        *courses.columns,
        *build_effect_columns(
            "transactions", "transactions", "check_rate", "checks", "known"
        ),
        *build_effect_columns(
            "audits",
            "test_purchases",
            "audit_pass_rate",
            "audit_passes",
            "test_purchases",
        ),
    )


def _sum_counts_around_sessions(
    timeline: DataFrame, keys: Sequence[str], window_days: int
) -> DataFrame:
    """Sum the counts before and after each ``session_date`` into ``counts``, grouped by ``keys``.

    Each ``timeline`` row holds either the counts for a ``day`` or a ``session_date``.

    Each day contributes to a contiguous range of session dates, optionally capped by
    ``counts_until``. A sweep line adds its counts at the start of that range and subtracts them at
    the end, so one cumulative sum gives all totals without a range join of days to sessions.
    """
    day, boundary_events = col("day"), []
    for period, first, last in (
        ("before", day + 1, day + window_days),
        ("after", day - window_days, day - 1),
    ):
        stop = greatest(first, least(last, "counts_until") + 1)
        for event_day, sign in ((first, 1), (stop, -1)):
            fields = (
                lit(period).alias("side"),
                event_day.alias("at"),
                lit(sign).alias("sign"),
            )
            boundary_events.append(struct(*fields))
    session_events = array(
        boundary_events[0].withField("at", unix_date("session_date"))
    )
    events = when(all_not_null("session_date"), session_events).otherwise(
        array(*boundary_events)
    )
    deltas = {
        f"{name}_{period}": sum_or_zero(
            when(col("side") == period, col("sign") * col(name))
        )
        for name in _COUNT_COLUMNS
        for period in _PERIODS
    }
    running_window = Window.partitionBy(*keys).orderBy("at")
    return (
        timeline.select(*keys, *_COUNT_COLUMNS, "session_date", inline(events))
        .groupBy(*keys, "at")
        .agg(
            F.max("session_date").alias("session_date"),
            *(delta.alias(name) for name, delta in deltas.items()),
        )
        .withColumn(
            "counts",
            struct(*(F.sum(name).over(running_window).alias(name) for name in deltas)),
        )
        .filter(all_not_null("session_date"))
        .select(*keys, "session_date", "counts")
    )
