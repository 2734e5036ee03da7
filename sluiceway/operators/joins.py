"""Joins between a large DataFrame and a lookup table that has few rows per join key.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which an aggregated lookup does not, and it switches to a broadcast join only after shuffling the
large side. So unless Spark can already tell from file sizes that the lookup is small, these joins
measure their inputs first, which triggers a Spark job at call time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from sluiceway.workspace import checkpoint_eagerly

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT_BUCKET = 20_000
# Caps both the number of salted keys and the salt buckets per key. Any key beyond the cap holds at
# most 1 / MAX_HOT_KEYS of the rows, and is joined without salting.
MAX_HOT_KEYS = 2_000

_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_WORD_BYTES = 8


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a typically small lookup (e.g. one row per tenant), computing the lookup once."""
    if _is_auto_broadcastable(lookup_df):
        return df.join(lookup_df, list(on), how)
    return join_by_size(df, checkpoint_eagerly(lookup_df), on, how)


def join_by_size(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Use a broadcast join or a salted join, depending on the size of the lookup.

    ``lookup_df`` should already be materialized, so that it is cheap to measure. If it fits within
    ``broadcast_limit`` bytes it is broadcast, which avoids shuffling ``df``. Otherwise, the join is
    salted.
    """
    if size_in_bytes(lookup_df) <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), list(on), how)
    return join_salted(df, lookup_df, on, how)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``df`` to spread them across tasks.

    Only the lookup rows for hot keys are replicated. ``keys_from`` is an optional, cheaper
    DataFrame with roughly the same keys as ``df``, used to detect hot keys; it affects
    performance, not the result.
    """
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(f"A {how} join would repeat lookup rows")
    if _is_auto_broadcastable(lookup_df):
        return df.join(lookup_df, list(on), how)
    hot_keys_df = _find_hot_keys(
        df if keys_from is None else keys_from, on, rows_per_piece
    )
    if hot_keys_df.isEmpty():
        return df.join(lookup_df, list(on), how)

    # Equal numbers of different types hash differently, so cast both sides to the types in ``df``.
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in on]
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        # Safe to broadcast: ``hot_keys_df`` has at most MAX_HOT_KEYS rows and two numeric columns.
        tagged_df = side_df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )
        return tagged_df.withColumn("_salt", salt).drop("_key", "_pieces")

    # Salting by input partition ID also spreads exact duplicates, which a row hash would not.
    # Unlike a random salt, it is stable across task retries.
    num_buckets = F.coalesce("_pieces", F.lit(1))
    salted_df = add_salt(df, F.spark_partition_id() % num_buckets)
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def size_in_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a DataFrame with a flat schema.

    Counts one 8-byte word per row and per field, plus the length of string and binary values.
    """
    row_size: Column = F.lit(_WORD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def _is_auto_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the auto-broadcast join threshold."""
    estimated_bytes = (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    sql_conf = lookup_df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def _find_hot_keys(df: DataFrame, on: Sequence[str], rows_per_piece: int) -> DataFrame:
    """Return the key hash and salt bucket count for up to ``MAX_HOT_KEYS`` hot keys."""
    num_buckets = F.least(
        F.ceil(F.col("count") / rows_per_piece), F.lit(MAX_HOT_KEYS)
    ).cast("int")
    return checkpoint_eagerly(
        df.groupBy(F.xxhash64(*on).alias("_key"))
        .count()
        .filter(F.col("count") > rows_per_piece)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("_key", num_buckets.alias("_pieces"))
    )
