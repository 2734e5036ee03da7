"""Conform DataFrames to a positional record layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def layout_columns(
    layout: StructType, **overrides: Column | None
) -> list[Column | str]:
    """Build a select list in the layout's column order.

    A column named in ``overrides`` takes that value, or a typed null for ``None``. The others are
    selected by name, so a missing source column fails instead of producing an empty field.
    """
    unknown_columns = overrides.keys() - set(layout.names)
    if unknown_columns:
        raise ValueError(f"Not in the layout: {', '.join(sorted(unknown_columns))}")
    return [
        (
            F.lit(overrides[field.name]).cast(field.dataType).alias(field.name)
            if field.name in overrides
            else field.name
        )
        for field in layout
    ]


def conform_to_layout(
    df: DataFrame, layout: StructType, **overrides: Column | None
) -> DataFrame:
    """Select exactly the layout's columns from ``df``; see :func:`layout_columns`."""
    return df.select(layout_columns(layout, **overrides))
