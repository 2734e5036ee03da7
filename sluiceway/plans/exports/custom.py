"""An example of how a team can define a custom export in SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.sources.sql import run_query
from sluiceway.sources.tables import read_table
from sluiceway.vendors import MAIN_VENDOR, SPARSE_VENDOR

EXPIRING_PROSPECTS = """
SELECT fi_id, vendor_name, branch_id,
       count_if(expiration_date < :date) AS expired_rows,
       count_if(expiration_date BETWEEN :date AND :current_month_last_date) AS expiring_rows,
       count(*) AS all_rows,
       CAST(:creation_date_time AS TIMESTAMP_NTZ) AS file_creation_date_time
FROM (
    SELECT fi_id, :main_vendor AS vendor_name, branch_id, expiration_date FROM {prospects}
    UNION ALL
    SELECT fi_id, :sparse_vendor, branch_id, expiration_date FROM {sparse_prospects}
)
GROUP BY fi_id, vendor_name, branch_id
"""


def export_expiring_prospects(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count prospect rows whose licence has expired or expires this month, by branch and vendor."""
    vendors = {"main_vendor": MAIN_VENDOR, "sparse_vendor": SPARSE_VENDOR}
    return run_query(
        EXPIRING_PROSPECTS, partial(read_table, spark, data_dir), run, vendors
    )
