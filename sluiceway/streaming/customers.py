"""Maintain the latest contact record for each customer as campaign loads arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluiceway.plans.customers.current import CAMPAIGN_CONTACTS
from sluiceway.sources.tables import stream_table
from sluiceway.streaming.batches import start_foreach_batch
from sluiceway.workspace import new_output_path


def track_contacts(
    customers_df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts campaign customer rows into the contacts table.

    Rows missing a tenant, key or load time are quarantined in a separate table.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        CAMPAIGN_CONTACTS.upsert(batch_df, path, batch_id)

    return start_foreach_batch(customers_df, path, upsert_batch, trigger_interval)


def stream_customer_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new campaign customer rows and return the contacts table."""
    path = output_dir or new_output_path(spark, "contacts")
    track_contacts(
        stream_table(spark, data_dir, "campaign_customers"), path
    ).awaitTermination()
    return CAMPAIGN_CONTACTS.table(spark, path).read()
