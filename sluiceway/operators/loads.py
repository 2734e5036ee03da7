"""Select snapshot loads. A load is all rows of a tenant that share a ``load_date_time``.

Spark does not skip Parquet row groups for a ``timestamp_ntz`` filter, so a large snapshot table
should be partitioned by ``load_date``. If that column is present, it is used for partition pruning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.dates import day_literal, is_between_days
from sluiceway.operators.joins import join_lookup
from sluiceway.schemas import LOAD_DATE
from sluiceway.workspace import checkpoint_eagerly

LOAD_KEY = ("fi_id", "load_date_time")


def load_date() -> Column:
    return F.col("load_date_time").cast("date").alias(LOAD_DATE)


def filter_loaded_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a complete load key: a non-null tenant ID and load timestamp."""
    return df.filter(F.col("fi_id").isNotNull() & F.col("load_date_time").isNotNull())


def filter_by_load_date(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Keep rows loaded within the inclusive date range and drop the partition column."""
    if LOAD_DATE in df.columns:
        in_range = F.col(LOAD_DATE).between(
            day_literal(start_date), day_literal(end_date)
        )
        df = df.filter(in_range).drop(LOAD_DATE)
    return df.filter(is_between_days("load_date_time", start_date, end_date))


def get_daily_latest_loads(df: DataFrame) -> DataFrame:
    """Return the latest ``load_date_time`` per tenant (``fi_id``) and UTC day (``load_date``)."""
    return (
        filter_loaded_rows(df)
        .groupBy("fi_id", load_date())
        .agg(F.max("load_date_time").alias("load_date_time"))
    )


def join_to_loads(df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``loads_df`` on the load key, pruning partitions where possible."""
    if LOAD_DATE in df.columns:
        loads_df = checkpoint_eagerly(loads_df)
        (load_dates,) = loads_df.agg(F.collect_set(load_date())).first()
        df = df.filter(F.col(LOAD_DATE).isin(*map(day_literal, load_dates))).drop(
            LOAD_DATE
        )
    return join_lookup(df, loads_df, LOAD_KEY)


def get_latest_load(df: DataFrame, day: date) -> DataFrame:
    """Return all rows of each tenant's latest load on ``day``, with no fallback to earlier days.

    Load times are aggregated and joined back because a window would put each tenant in one task.
    """
    day_df = filter_by_load_date(df, day, day)
    return join_to_loads(day_df, get_daily_latest_loads(day_df).select(*LOAD_KEY))
