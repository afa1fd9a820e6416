"""Find users who work in multiple shops and group the shops connected by shared staff."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    min_by,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.clock import truncate_to_hour
from tillwatch.functions.lists import sorted_array_join
from tillwatch.operators.tallies import (
    CASHIER_KEYS,
    aggregate_sales_high_cardinality,
    all_not_null,
    aggregate_sales,
    filter_not_null,
)
from tillwatch.session import compute_num_tasks
from tillwatch.storage.scratch import alternating_paths, materialise


def find_multi_shop_users(transactions: DataFrame) -> DataFrame:
    """Return users with sales in multiple shops, with their busiest shop and overall check rate."""
    volume_desc = struct(-col("transactions"), "store_number")
    return (
        aggregate_sales(transactions.filter(all_not_null(*CASHIER_KEYS)), *CASHIER_KEYS)
        .groupBy("user_id")
        .agg(
            count("*").alias("shops"),
            sorted_array_join(collect_list("store_number")).alias("store_numbers"),
            min_by("store_number", volume_desc).alias("main_store"),
            F.sum("transactions").alias("total_transactions"),
            try_divide(F.sum("checks"), F.sum("known")).alias("check_rate"),
        )
        .filter(col("shops") > 1)
    )


def concurrent_logins(transactions: DataFrame) -> DataFrame:
    """Find logins with sales in multiple shops in the same clock hour, and count those hours.

    Such a login is almost certainly shared, so its flags cannot be attributed to one person.
    """
    sales = filter_not_null(
        transactions.filter(all_not_null(*CASHIER_KEYS)), "transaction_datetime"
    )
    sales = sales.withColumn("hour", truncate_to_hour(col("transaction_datetime")))
    num_partitions = compute_num_tasks(transactions.sparkSession, transactions.count())
    return (
        aggregate_sales_high_cardinality(
            sales, [*CASHIER_KEYS, "hour"], num_partitions, together=["user_id", "hour"]
        )
        .groupBy("user_id", "hour")
        .agg(count("*").alias("shops"), F.sum("transactions").alias("transactions"))
        .filter(col("shops") > 1)
        .groupBy("user_id")
        .agg(
            count("*").alias("shared_hours"),
            F.max("shops").alias("most_shops"),
            F.sum("transactions").alias("transactions"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
        )
    )


def group_shops_by_shared_staff(transactions: DataFrame) -> DataFrame:
    """Assign each shop with sales to its connected component in the shared-staff graph.

    Each of a user's shops gets an edge to their lowest-numbered shop (``home``). This yields the
    same components as linking every pair, and the graph contains only shops rather than users.
    """
    home_shop = F.min("store_number").over(Window.partitionBy("user_id"))
    edges = materialise(
        transactions.select(*CASHIER_KEYS)
        .dropna()
        .distinct()
        .withColumn("home", home_shop)
        .groupBy("store_number", "home")
        .agg(count_if(col("store_number") == col("home")).alias("home_users"))
    )
    roots = connected_components(edges.select("store_number", "home"))
    group_window = Window.partitionBy("group_id")
    return (
        edges.groupBy("store_number")
        .agg(F.sum("home_users").alias("home_users"))
        .join(roots.toDF("store_number", "root"), "store_number", "left")
        .withColumn("group_id", coalesce("root", "store_number"))
        .select(
            "store_number",
            "group_id",
            count("*").over(group_window).alias("group_shops"),
            F.sum("home_users").over(group_window).alias("group_users"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to its root, the smallest node in its component.

    Roots have no row of their own. Uses the alternating large-star/small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), whose iteration count grows
    with the logarithm of the graph's size rather than with its diameter.
    """
    high, low = col("high"), col("low")
    endpoints = [
        greatest(*edges.columns).alias("high"),
        least(*edges.columns).alias("low"),
    ]
    edges = edges.select(*endpoints).filter(high != low)
    for path in alternating_paths(edges.sparkSession):
        edges = materialise(_small_star(_large_star(edges)), path)
        if _is_star_forest(edges):
            return edges


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("low", "high")).toDF("node", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    min_node = least("node", F.min("neighbour").over(Window.partitionBy("node")))
    return (
        _to_bidirectional_edges(edges)
        .withColumn("low", min_node)
        .filter(col("neighbour") > col("node"))
        .select(col("neighbour").alias("high"), "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    high, low = col("high"), col("low")
    min_node = F.min(low).over(Window.partitionBy(high))
    source_node = when(low == min_node, high).otherwise(low)
    return edges.select(source_node.alias("high"), min_node.alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    has_smaller = bool_or(col("neighbour") < col("node"))
    nodes = (
        _to_bidirectional_edges(edges)
        .groupBy("node")
        .agg((has_smaller & (count("*") > 1)).alias("open"))
    )
    return nodes.filter("open").isEmpty()
