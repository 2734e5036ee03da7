"""Address history and load history derived from successive snapshot loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.functions.text import has_text
from sluiceway.operators.grouping import max_row_per_key
from sluiceway.operators.loads import LOAD_KEY, filter_loaded_rows
from sluiceway.schemas import CUSTOMER_KEY
from sluiceway.sources.tables import read_table

SNAPSHOT_TABLES = ("mailing_list", "campaign_customers")
_ADDRESS_COLUMNS = ("address_1", "city", "state", "zipcode")


def build_address_history(customers_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing a customer's consecutive loads with the same address.

    Each load is first deduplicated to one address per customer, so a customer's window holds one
    row per load regardless of duplicate keys.
    """
    valid_df = filter_loaded_rows(customers_df).filter(has_text("customer_key"))
    per_load_df = max_row_per_key(
        valid_df, [*CUSTOMER_KEY, "load_date_time"], _ADDRESS_COLUMNS
    )

    customer_window = Window.partitionBy(*CUSTOMER_KEY)
    load_window = customer_window.orderBy("load_date_time")
    address = F.struct(*_ADDRESS_COLUMNS)
    address_changes_df = per_load_df.withColumns(
        {
            "moved": ~address.eqNullSafe(F.lag(address).over(load_window)),
            "loads_left": F.count("*").over(customer_window)
            - F.row_number().over(load_window)
            + 1,
        }
    ).filter("moved")
    return address_changes_df.select(
        *CUSTOMER_KEY,
        F.col("load_date_time").alias("valid_from"),
        F.lead("load_date_time").over(load_window).alias("valid_to"),
        *_ADDRESS_COLUMNS,
        (F.col("loads_left") - F.lead("loads_left", 1, 0).over(load_window)).alias(
            "load_count"
        ),
    )


def count_loads(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each load in the given snapshot tables."""
    tagged_dfs = [
        filter_loaded_rows(df).select(F.lit(name).alias("source_table"), *LOAD_KEY)
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("source_table", *LOAD_KEY)
        .agg(F.count("*").alias("row_count"))
    )


def describe_loads(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each load with the previous one. The window runs over load counts, not raw rows."""
    load_window = Window.partitionBy("source_table", "fi_id").orderBy("load_date_time")
    load_date = F.col("load_date_time").cast("date")
    previous_count = F.lag("row_count").over(load_window)
    return count_loads(tables).withColumns(
        {
            "is_day_latest": ~load_date.eqNullSafe(F.lead(load_date).over(load_window)),
            "previous_load_date_time": F.lag("load_date_time").over(load_window),
            "previous_row_count": previous_count,
            "size_ratio": F.col("row_count") / previous_count,
        }
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's successive addresses with their validity periods."""
    return build_address_history(read_table(spark, data_dir, "campaign_customers"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot load, showing whether its day's export uses it and if it is truncated."""
    return describe_loads(
        {name: read_table(spark, data_dir, name) for name in SNAPSHOT_TABLES}
    )
