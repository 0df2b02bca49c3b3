"""Join helpers: size-checked broadcasts, salted joins for skewed keys and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.session import BROADCAST_BYTES, materialize

# Estimated size of a row with a few string and numeric columns in a broadcast hash table.
_ROW_BYTES = 128
# Number of salt values across which the rows of a hot key are distributed.
_SALT_BUCKETS = 1024


def broadcast_if_small(
    df: DataFrame, row_count: int, array_length: int = 0
) -> DataFrame:
    """Hint a broadcast if ``row_count`` rows, each with ``array_length`` numbers, fit the limit.

    Larger inputs are shuffled, and adaptive query execution splits any skewed partitions.
    """
    estimated_bytes = row_count * (_ROW_BYTES + 8 * array_length)
    return (
        F.broadcast(df)
        if estimated_bytes <= BROADCAST_BYTES.get(df.sparkSession)
        else df
    )


def prepare_lookup(df: DataFrame, array_length: int = 0) -> DataFrame:
    """Materialize and count the smaller side of a join, and broadcast it if it fits the limit."""
    materialized = materialize(df)
    return broadcast_if_small(materialized, materialized.count(), array_length)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, fact_count: int
) -> DataFrame:
    """Left-join ``df``, which may be heavily skewed on ``key``, with ``lookup_df``.

    ``lookup_df`` has ``fact_count`` rows, one per key, and is broadcast if small. Otherwise ``df``
    is salted by ``salt_by``, and each lookup row is replicated only for the salts that occur with
    its key, which avoids needless copies for rare keys.
    """
    if fact_count * _ROW_BYTES <= BROADCAST_BYTES.get(df.sparkSession):
        return df.join(F.broadcast(lookup_df), key, "left")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(_SALT_BUCKETS)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe equality on the keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
