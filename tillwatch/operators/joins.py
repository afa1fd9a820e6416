"""Joins for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillwatch.session import get_parallelism

HOT_KEY_SHARE = 0.005
# The number of frequency counters one task can merge in a few seconds.
MAX_MERGED_COUNTERS = 20_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_frequent_values(df: DataFrame, column: Column, support: float) -> list:
    """Return at most ``1 / support`` values, including all whose row share exceeds ``support``.

    Each task keeps a sketch of that fixed size. Input splits are coalesced only if there are so
    many that their sketches would hold more than ``MAX_MERGED_COUNTERS`` counters in total.
    """
    max_partitions = max(
        get_parallelism(df.sparkSession), int(MAX_MERGED_COUNTERS * support)
    )
    values = df.select(column.alias("value")).coalesce(max_partitions)
    return values.freqItems(["value"], support).first()[0]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys, including null, frequent enough in ``df`` to need salting."""
    return find_frequent_values(df, xxhash64(*keys), HOT_KEY_SHARE)


def deduplicate_hot_key_rows(
    df: DataFrame, keys: Sequence[str], hot_hashes: list[int] | None = None
) -> DataFrame:
    """Deduplicate the rows with hot keys, so that no single task receives all the duplicates."""
    is_hot = xxhash64(*keys).isin(
        find_hot_keys(df, keys) if hot_hashes is None else hot_hashes
    )
    return df.filter(~is_hot).unionByName(df.filter(is_hot).distinct())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_hashes: list[int] | None = None,
    min_partitions: int = 0,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` across all tasks.

    ``find_hot_keys`` scans the key columns unless ``hot_hashes`` is given. Hot-key rows are salted
    with their source partition id, which is stable across task retries, and only their ``lookup``
    rows are replicated once per salt. All other keys join as usual. If ``df`` has to be shuffled,
    the shuffle uses at least ``min_partitions`` partitions.
    """
    num_salts = get_parallelism(df.sparkSession)
    is_hot = xxhash64(*keys).isin(
        find_hot_keys(df, keys) if hot_hashes is None else hot_hashes
    )
    salted = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    # Equal keys produce the same hash only if they have the same type.
    lookup = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    if min_partitions:
        # Spark matches this partition count on the other side, unless it can broadcast this one.
        replicated = replicated.repartition(
            max(min_partitions, num_salts), *keys, "_salt"
        )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
