"""Group-by operations that use map-side aggregation to avoid skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sluiceway.functions.text import normalize_for_comparison


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the maximum tuple of ``order`` columns for each key, plus ``aggregates``.

    Strings compare by code point and nulls sort first. Every column taken from the selected row is
    part of the comparison, so the result does not depend on input order.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order)).alias("greatest"), *agg_exprs)
        .select(*keys, "greatest.*", *aggregates)
    )


def group_ignoring_case(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Group by ``keys``, ignoring case and trailing spaces to match the source databases.

    Each string key is returned as the minimum original value in its group. Nulls form one group.
    """
    string_keys = [
        key for key in keys if isinstance(df.schema[key].dataType, StringType)
    ]
    group_cols = [
        (
            normalize_for_comparison(key).alias(f"folded_{key}")
            if key in string_keys
            else key
        )
        for key in keys
    ]
    agg_exprs = {key: F.min(key) for key in string_keys} | aggregates
    return (
        df.groupBy(*group_cols)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(*keys, *aggregates)
    )
