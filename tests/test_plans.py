"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.compare import assert_same_rows
from tillwatch.operators import signals
from tillwatch.operators.joins import salted_join
from tillwatch.operators.tallies import CASHIER_CATEGORY_KEYS, aggregate_sales
from tillwatch.plans.views import register_signal_views
from tillwatch.sources.landing import LandingReader


@pytest.fixture
def plan(settings, capsys):
    """Return a function that captures a physical plan, with auto-broadcast off to mimic large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cashier_profiles_use_one_column_pruned_scan_and_two_shuffles(
    spark, messy_dir, plan
):
    aggregates_df = aggregate_sales(
        LandingReader(spark, messy_dir).transactions(), *CASHIER_CATEGORY_KEYS
    )
    plan_text = plan(signals.build_cashier_profiles(aggregates_df))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert not re.search("transaction_id|transaction_time|received_at", read_schema)
    assert plan_text.count("Exchange") == 2
    assert plan_text.rindex("Exchange") < plan_text.index("partial_count")


def test_training_flags_do_not_rescan_transactions(spark, messy_dir, plan):
    reader = LandingReader(spark, messy_dir)
    plan_text = plan(signals.training_flags(reader.transactions(), reader.audits()))
    assert "test_purchases.parquet" in plan_text
    assert "till_transactions.parquet" not in plan_text


def test_training_flags_view_scans_transactions_once(
    spark, settings, messy_dir, plan, capsys
):
    settings({"spark.sql.adaptive.enabled": False})
    reader = LandingReader(spark, messy_dir)
    register_signal_views(reader.transactions(), reader.audits())
    spark.table("training_flags").explain("formatted")
    assert capsys.readouterr().out.count("till_transactions.parquet") == 1


@pytest.fixture
def lopsided(spark, settings) -> tuple[DataFrame, DataFrame]:
    """Return a skewed DataFrame (a third of keys are 0, a third null) and a lookup of even keys."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    skewed_df = spark.range(9000, numPartitions=32).withColumn("key", join_key)
    return skewed_df, spark.range(0, 9000, 2).selectExpr(
        "CAST(id AS INT) AS key", "-id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, how):
    skewed_df, lookup_df = lopsided
    expected = skewed_df.join(lookup_df, "key", how).collect()
    assert_same_rows(salted_join(skewed_df, lookup_df, ["key"], how), expected)


def test_salted_join_spreads_skewed_keys_across_partitions(lopsided):
    joined_df = salted_join(*lopsided, ["key"], "left").withColumn(
        "task", spark_partition_id()
    )
    max_group_size = (
        joined_df.groupBy("key", "task").count().agg(F.max("count")).first()[0]
    )
    assert max_group_size < 3000 * 0.8
