"""Find the connected components of an edge list without collecting any component in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillwatch.llm.tasks import checkpoint_to_storage
from tillwatch.storage.scratch import alternating_paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's root, the minimum id. Roots have no output row.

    Each edge has a ``node`` and a smaller ``parent``. In each iteration, a node keeps its minimum
    parent and links its other parents to that one. Pointer jumping then moves each edge to its
    grandparent, halving path lengths. A high-degree parent is only ever used as a join key, so
    Spark can split the skew across tasks.
    """
    paths = alternating_paths(edges.sparkSession)
    edges = checkpoint_to_storage(
        edges.select("node", "parent").distinct(), f"{next(paths)}/links"
    )
    node, parent, min_parent, grandparent = map(
        col, ("node", "parent", "lowest", "above")
    )
    for path in paths:
        min_parents = checkpoint_to_storage(
            edges.groupBy("node").agg(F.min("parent").alias("lowest")), f"{path}/best"
        )
        is_extra_parent = parent != min_parent
        relinked_edges = edges.join(min_parents, "node").select(
            when(is_extra_parent, parent).otherwise(node).alias("node"),
            "lowest",
            is_extra_parent.alias("moved"),
        )
        grandparents = min_parents.select(
            node.alias("lowest"), min_parent.alias("above")
        )
        compressed_edges = relinked_edges.join(grandparents, "lowest", "left").groupBy(
            "node", coalesce(grandparent, min_parent).alias("parent")
        )
        changed = F.max(col("moved") | grandparent.isNotNull()).alias("moved")
        edges = checkpoint_to_storage(compressed_edges.agg(changed), f"{path}/links")
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
