"""Parse headerless delivered files into typed rows, mapping columns by position."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sluiceway.functions.delimited import serialize_value, parse_value, split_record
from sluiceway.functions.evaluation import with_pushdown_barrier
from sluiceway.sources.record_blocks import (
    BLOCK_BYTES,
    MAX_RECORD_BYTES,
    list_files,
    read_records,
)
from sluiceway.sources.tables import land_table


@dataclass(frozen=True)
class DeliveredFiles:
    """Parsed records from a set of delivered files.

    ``records`` has one row per record, with its source ``file`` and either its typed ``fields`` or
    its raw text in ``bad_record``. A record is malformed if it has the wrong field count, misplaced
    quotes or line breaks, or a value that does not exactly match the delivery format.
    """

    records: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Valid records, with one column per schema field. Empty fields are null."""
        return self.records.filter(F.col("bad_record").isNull()).select("fields.*")

    @property
    def rejected(self) -> DataFrame:
        return self.records.filter(F.col("bad_record").isNotNull()).drop("fields")

    def land(self, path: str) -> DeliveredFiles:
        """Write valid and malformed records to a new table in a single pass over the files."""
        return DeliveredFiles(land_table(self.records, path))


def read_delivered(
    spark: SparkSession,
    path: str,
    schema: StructType,
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DeliveredFiles:
    """Read a file, a directory of part files or a glob. The result is empty if nothing matches."""
    records_df = read_records(list_files(spark, path), block_bytes, max_record_bytes)
    return DeliveredFiles(parse_records(records_df, schema).drop("record"))


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``file`` and ``record`` with typed ``fields``, or ``bad_record`` if malformed."""
    record = F.col("record")
    raw_values = F.col("texts")
    is_valid = ~F.col("is_fragment") & (record != "") & F.is_valid_utf8(record)
    is_valid &= F.size(raw_values) == len(schema)
    fields = []
    for position, field in enumerate(schema):
        raw_value = F.nullif(F.get(raw_values, position), F.lit(""))
        value = parse_value(raw_value, field.dataType)
        fields.append(value.alias(field.name))
        if field.dataType != StringType():
            is_valid &= serialize_value(value, field.dataType).eqNullSafe(raw_value)
    return (
        records_df.withColumn("texts", with_pushdown_barrier(split_record(record)))
        .withColumn("is_good", with_pushdown_barrier(is_valid.eqNullSafe(True)))
        .select(
            "file",
            "record",
            F.when(F.col("is_good"), F.struct(*fields)).alias("fields"),
            F.when(~F.col("is_good"), record).alias("bad_record"),
        )
    )
