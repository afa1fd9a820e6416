"""Tests that approximate aggregates stay within their stated error bounds."""

import math

import pytest

from tests.compare import assert_same_rows, query_definition_rows
from tillwatch.reports import behaviour, feed_health


def within_rank_error(
    estimate, sorted_values: list, quantile: float, rank_error: float = 0.002
) -> bool:
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_check_rate_bounds_within_rank_error(spark, data_dir):
    stats = query_definition_rows(data_dir, "user_check_rate_stats")
    rates = sorted(
        rate for *_, num_sales, rate in stats if num_sales >= 10 and rate is not None
    )
    (row,) = behaviour.approx_check_rate_bounds(spark, data_dir).collect()
    assert row.cashiers == len(rates)
    assert within_rank_error(row.p05, rates, 0.05)
    assert within_rank_error(row.p85, rates, 0.85)
    assert (row.low_cutoff, row.high_cutoff) == (max(row.p05, 0.05), min(row.p85, 0.5))


def test_approx_feed_delays_within_rank_error(spark, data_dir):
    query = """
        SELECT store_number, list_sort(list(floor(epoch(received_at - transaction_datetime))))
        FROM sales WHERE transaction_datetime IS NOT NULL GROUP BY ALL
    """
    exact_delays = dict(query_definition_rows(data_dir, "sales", query))
    rows = feed_health.approx_feed_delays(spark, data_dir).collect()
    assert len(rows) == len(exact_delays)
    for store, count, p50, p95, p99, max_delay in rows:
        assert (count, max_delay) == (len(exact_delays[store]), exact_delays[store][-1])
        assert p50 <= p95 <= p99
        for estimate, quantile in ((p50, 0.5), (p95, 0.95), (p99, 0.99)):
            assert within_rank_error(estimate, exact_delays[store], quantile)


def test_approx_active_users_within_tolerance(spark, data_dir):
    query = """
        SELECT
            date_trunc('month', transaction_date)::DATE, category, count(*), count(DISTINCT user_id)
        FROM sales
        WHERE user_id IS NOT NULL AND category IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY CUBE (1, 2)
    """
    exact_counts = {
        row[:2]: row[2:] for row in query_definition_rows(data_dir, "sales", query)
    }
    rows = behaviour.approx_active_users(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        num_sales, num_users = exact_counts[row.month_start, row.category]
        assert row.transactions == num_sales
        assert row.active_users == pytest.approx(num_users, rel=0.05, abs=2)


@pytest.mark.parametrize("share", [0.0005, 0.005])
def test_approx_hotspots_match_exact_heavy_hitters(spark, data_dir, share):
    query = f"""
        SELECT store_number, user_id, category, count(*), sum(count(*)) OVER () AS total
        FROM cashier_sales WHERE NOT id_check_complete AND category IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY count(*) >= {share} * total
    """
    expected = query_definition_rows(data_dir, "cashier_sales", query)
    assert expected
    assert_same_rows(
        behaviour.approx_unchecked_hotspots(spark, data_dir, share), expected
    )
