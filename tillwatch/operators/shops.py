"""Helpers for the shop list, which may omit trading shops or contain duplicate store numbers.

Nothing here forces a broadcast. Spark broadcasts the list when its files are small enough, and
wherever possible callers join it to data that is already aggregated to a few rows per shop.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from tillwatch.operators.tallies import all_not_null


def deduplicate_shops(shops: DataFrame) -> DataFrame:
    """Keep one row per store number, the first by shop name, so that joins do not fan out."""
    sort_order = [asc_nulls_last(name) for name in ("shop_name", "region", "format")]
    row_number = F.row_number().over(
        Window.partitionBy("store_number").orderBy(*sort_order)
    )
    ranked = shops.filter(all_not_null("store_number")).withColumn("place", row_number)
    return ranked.filter(col("place") == 1).drop("place")


def filter_to_listed_shops(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the rows whose store number is in the shop list."""
    return df.join(shops, "store_number", "left_semi")


def filter_to_unlisted_shops(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the rows whose store number is null or not in the shop list."""
    return df.join(shops, "store_number", "left_anti")
