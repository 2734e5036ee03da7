"""Column profiles per tenant: missing values, lengths and values that need quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sluiceway.functions.delimited import needs_quotes
from sluiceway.sources.tables import read_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns except ``fi_id`` in a single scan, returning one row per tenant and column.

    Values are aggregated by column position on the map side, so only partial aggregates are shuffled.
    """
    fields = [field for field in df.schema if field.name != "fi_id"]
    string_flags = [isinstance(field.dataType, StringType) for field in fields]
    # Non-string columns are only checked for nulls, so use a placeholder for their values.
    values = [
        F.col(field.name) if is_string else F.when(F.col(field.name).isNotNull(), "x")
        for field, is_string in zip(fields, string_flags)
    ]
    value = F.col("value")
    position = F.col("position")
    metrics = {
        "row_count": F.count("*"),
        "null_count": F.count("*") - F.count(value),
        "blank_count": F.count_if(F.rtrim(value) == ""),
        "quoted_count": F.count_if(needs_quotes(value)),
        "max_length": F.when(F.lit(string_flags)[position], F.max(F.length(value))),
    }
    column_name = F.lit([field.name for field in fields])[position]
    return (
        df.select("fi_id", F.posexplode(F.array(*values)).alias("position", "value"))
        .groupBy("fi_id", "position")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select("fi_id", column_name.alias("column_name"), *metrics)
    )


def profile_prospect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every prospect column per tenant, for review before a delivery."""
    return profile_columns(read_table(spark, data_dir, "prospects"))
