"""Publish a single dataset for all tenants without using the export catalog."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway import schemas
from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.delimited import encode_record, record_size_bytes
from sluiceway.operators.tenants import Tenants
from sluiceway.plans.exports.snapshots import export_mailing_list
from sluiceway.sinks.archive import publish_files
from sluiceway.sinks.delimited import write_delimited
from sluiceway.sources.delivered import DeliveredFiles, parse_records
from sluiceway.sources.listing import find_files
from sluiceway.sources.record_blocks import read_records
from sluiceway.sources.tables import read_table
from sluiceway.vendors import CAMPAIGN_VENDOR, MAIN_VENDOR
from sluiceway.workspace import new_output_path

# Path at which downstream consumers expect each tenant's daily file.
DAILY_PATH = "reservoir/{export_name}/{fi_id}/vendor_{vendor}/{date}/{export_name}.txt"


@dataclass(frozen=True)
class DailyFiles:
    """The files of one dataset in an archive: one per tenant and day."""

    export_name: str
    vendor: str
    layout: StructType

    def publish(self, df: DataFrame, archive: str, run: RunTime) -> DataFrame:
        """Write or overwrite the run date's file for each tenant in ``df``; return the manifest."""
        return self.publish_by_day(df, archive, F.lit(run.day))

    def publish_by_day(
        self, df: DataFrame, archive: str, file_date: Column
    ) -> DataFrame:
        """Write or overwrite one file per tenant and ``file_date``; return the manifest."""
        path = F.lit(self._path("{fi_id}", "{date}"))
        for placeholder, value in (("{fi_id}", F.col("fi_id")), ("{date}", file_date)):
            path = F.replace(path, F.lit(placeholder), value.cast("string"))
        manifest = publish_files(
            df.select(path.alias("path"), *self.layout.names), archive
        )
        return manifest.select(extract_tenant_id(F.col("path")).alias("fi_id"), "*")

    def read(self, spark: SparkSession, archive: str, run: RunTime) -> DeliveredFiles:
        """Read all tenants' files for the run date."""
        records = read_records(find_files(spark, archive, self._path("*", run.day)))
        return DeliveredFiles(parse_records(records, self.layout).drop("record"))

    def list(self, spark: SparkSession, archive: str) -> DataFrame:
        """List all files with their tenant, vendor and date, without opening them."""
        files = find_files(spark, archive, self._path("*", "????-??-??"))
        return files.withColumns(self.place_of("path")).dropna()

    def place_of(self, path_column: str) -> dict[str, Column]:
        """Return expressions that extract the tenant, vendor and date from a file path column."""
        return {
            "fi_id": extract_tenant_id(F.col(path_column)),
            "vendor": F.regexp_extract(path_column, "/vendor_([^/]*)/[^/]*/[^/]*$", 1),
            "file_date": F.split_part(path_column, F.lit("/"), F.lit(-2)).try_cast(
                "date"
            ),
        }

    def _path(self, fi_id: str, file_date: object) -> str:
        return DAILY_PATH.format(
            export_name=self.export_name,
            fi_id=fi_id,
            vendor=self.vendor,
            date=file_date,
        )


MAILING_LISTS = DailyFiles("mailing_list", CAMPAIGN_VENDOR, schemas.MAILING_LIST_FILE)
CAMPAIGN_CUSTOMERS = DailyFiles(
    "customers", CAMPAIGN_VENDOR, schemas.CAMPAIGN_CUSTOMER_FILE
)
PROSPECTS = DailyFiles("prospects_data", MAIN_VENDOR.lower(), schemas.PROSPECT_FILE)


def relative_archive_path(file_path: Column) -> Column:
    """Return a daily file's path relative to the archive root."""
    return F.substring_index(file_path, "/", -len(DAILY_PATH.split("/")))


def extract_tenant_id(file_path: Column) -> Column:
    """Extract the tenant ID from a daily file's path, or null if that segment is not an ID."""
    tenant_index = DAILY_PATH.split("/").index("{fi_id}")
    tenant_prefix = F.substring_index(
        relative_archive_path(file_path), "/", tenant_index + 1
    )
    return F.substring_index(tenant_prefix, "/", -1).try_cast("bigint")


def publish_single_files(
    spark: SparkSession,
    data_dir: str,
    run: RunTime = DEFAULT_RUN_TIME,
    tenants: Tenants = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each tenant's mailing list for the run date as a single plain-text file."""
    mailing_list = export_mailing_list(spark, data_dir, run, tenants)
    return MAILING_LISTS.publish(
        mailing_list, output_dir or new_output_path(spark, "archive"), run
    )


def encode_delimited_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw prospects in the delivery format, and return the records and their sizes."""
    prospects = read_table(spark, data_dir, "prospects")
    write_delimited(prospects, output_dir or new_output_path(spark, "records"))
    records = prospects.select("fi_id", encode_record(prospects.schema).alias("record"))
    return records.withColumn("byte_count", record_size_bytes("record"))
