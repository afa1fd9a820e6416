"""Array formatting for flat tables and exports."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, nullif, sort_array


def sorted_array_join(values: Column) -> Column:
    """Sort a string array by code point and join it with commas, returning null if empty."""
    return nullif(array_join(sort_array(values), ", "), lit(""))
