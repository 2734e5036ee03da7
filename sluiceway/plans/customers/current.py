"""Persisted tables with one current row per customer, upserted from successive deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from sluiceway.functions.text import has_text
from sluiceway.operators.grouping import max_row_per_key
from sluiceway.schemas import CUSTOMER_KEY, SOURCE_TABLES, build_schema
from sluiceway.sinks.merged import MergedTable
from sluiceway.sources.tables import read_table
from sluiceway.workspace import new_output_path


@dataclass(frozen=True)
class CurrentCustomers:
    """Rules for merging one source into a table of current customers.

    The row with the latest ``loaded_at`` is kept, with ties broken by ``attributes`` in order. This
    makes merges idempotent and independent of delivery order.
    """

    source_table: str
    attributes: tuple[str, ...]
    loaded_at: str
    first_loaded_at: str
    needs_load_time: bool

    def table(self, spark: SparkSession, path: str) -> MergedTable:
        base_schema = build_schema(*CUSTOMER_KEY, *self.attributes, self.loaded_at)
        schema = base_schema.add(self.first_loaded_at, TimestampNTZType())
        return MergedTable(spark, f"{path}/current", schema, self._keep_winners)

    def set_aside(self, spark: SparkSession, path: str) -> MergedTable:
        """Return the quarantine table of full source rows that could not be tied to a customer."""
        return MergedTable(spark, f"{path}/set_aside", SOURCE_TABLES[self.source_table])

    def upsert(self, df: DataFrame, path: str, batch_id: int | None = None) -> None:
        """Insert new customers and update existing ones. Customers not in ``df`` are unchanged."""
        is_valid = F.col("fi_id").isNotNull() & has_text("customer_key")
        if self.needs_load_time:
            is_valid &= F.col(self.loaded_at).isNotNull()
        updates_df = df.filter(is_valid).withColumn(
            self.first_loaded_at, F.col(self.loaded_at)
        )
        self.table(df.sparkSession, path).merge(updates_df, batch_id)
        quarantine = self.set_aside(df.sparkSession, path)
        invalid_df = df.filter(~is_valid)
        if batch_id is None:
            # Without a batch ID, a replayed delivery can only be detected by comparing rows.
            invalid_df = invalid_df.select(quarantine.schema.names).exceptAll(
                quarantine.read()
            )
        quarantine.merge(invalid_df, batch_id)

    def _keep_winners(self, df: DataFrame) -> DataFrame:
        aggs = {self.first_loaded_at: F.min(self.first_loaded_at)}
        latest_df = max_row_per_key(
            df, CUSTOMER_KEY, [self.loaded_at, *self.attributes], **aggs
        )
        return latest_df.select(*CUSTOMER_KEY, *self.attributes, self.loaded_at, *aggs)


VENDOR_CUSTOMERS = CurrentCustomers(
    source_table="vendor_customers",
    attributes=(
        "master_person_id",
        "full_name",
        "address_1",
        "city",
        "state",
        "zipcode",
        "email",
    ),
    loaded_at="data_load_date",
    first_loaded_at="first_load_date",
    needs_load_time=False,
)

CAMPAIGN_CONTACTS = CurrentCustomers(
    source_table="campaign_customers",
    attributes=("full_name", "email", "phone_number", "address_1", "zipcode"),
    loaded_at="load_date_time",
    first_loaded_at="first_seen",
    needs_load_time=True,
)


def merge_vendor_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the vendor's delivery into the current customers table and return that table."""
    path = output_dir or new_output_path(spark, "vendor-customers")
    VENDOR_CUSTOMERS.upsert(read_table(spark, data_dir, "vendor_customers"), path)
    return VENDOR_CUSTOMERS.table(spark, path).read()
