"""Helpers for building small source tables from dictionaries. Missing columns default to null."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sluiceway.schemas import SOURCE_TABLES

_PARSERS_BY_TYPE = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}

DAILY_PREFIX = "reservoir/{export_name}/{fi_id}/vendor_{vendor}/{date}"
MONTHLY_PREFIX = "reservoir/{vendor}/{export_name}/{current_month_last_date}"


def make_catalog_step(
    key: str, step: int, name: str, query: str, prefix: str = DAILY_PREFIX, **overrides
) -> dict:
    return {
        "export_key": key,
        "step": step,
        "export_name": name,
        "vendor": "main",
        "query_name": query,
        "source_database": "fi_{fi_id}" if "{fi_id}" in prefix else "{env}_shared",
        "source_cluster": "marketing",
        "bucket_template": "archive-{env}-{region}",
        "prefix_template": prefix,
        **overrides,
    }


CATALOG = [
    make_catalog_step("prospects", 1, "prospects", "export_prospects"),
    make_catalog_step(
        "sparse", 1, "prospects", "export_sparse_prospects", vendor="second"
    ),
    make_catalog_step("enriched", 1, "enriched", "export_vendor_customers"),
    make_catalog_step("enriched", 2, "links", "export_prospect_customer_mapping"),
    make_catalog_step(
        "lists", 1, "lists", "export_mailing_list", source_database="campaigns"
    ),
    make_catalog_step("contacts", 1, "contacts", "export_campaign_customers"),
    make_catalog_step(
        "features", 1, "features", "export_feature_signup", "settings/{date}"
    ),
    make_catalog_step(
        "monthly", 1, "summary", "export_subscriber_summary", MONTHLY_PREFIX
    ),
    make_catalog_step(
        "monthly", 2, "referrals", "export_referral_fee_summary", MONTHLY_PREFIX
    ),
    make_catalog_step(
        "monthly", 3, "detail", "export_subscriber_detail_status", MONTHLY_PREFIX
    ),
]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = SOURCE_TABLES[table_name]

    def parse_value(column: str, value):
        parser = _PARSERS_BY_TYPE.get(schema[column].dataType.typeName())
        return parser(value) if parser and isinstance(value, str) else value

    parsed_rows = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(parsed_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SOURCE_TABLES[table_name]
    )


def add_file(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[Mapping]
) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables (empty unless rows are provided) and return the directory path."""
    for table_name, rows in ({name: [] for name in SOURCE_TABLES} | tables).items():
        add_file(data_dir, table_name, rows)
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Read all files under a folder recursively and return their bytes keyed by relative path."""
    file_paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in file_paths}
