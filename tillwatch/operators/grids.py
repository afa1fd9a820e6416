"""DataFrames of fixed labels, for reports that need a row even where there is no data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def build_parameter_grid(spark: SparkSession, **choices: Sequence) -> DataFrame:
    """Build the Cartesian product of the given literal values, with one column per keyword."""
    grid = spark.range(1, numPartitions=1)
    for name, values in choices.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.select(*choices)
