"""Corpus table readers and column expressions shared by the operators."""

import os
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_INPUT_PREFIX = "input_"
_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table with its declared schema."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, file_name)


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def first_value_by_id(
    value: Column, row_id: Column, keep: str, *tie_breakers: Column
) -> Column:
    """Aggregate to the ``value`` of the row with the "smallest" or "largest" id, nulls last."""
    if keep == "smallest":
        return F.min_by(value, F.struct(row_id.isNull(), row_id, *tie_breakers))
    if keep == "largest":
        return F.max_by(value, F.struct(row_id, *tie_breakers))
    raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")


def add_working_columns(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns, prefixing the input columns to avoid name collisions."""
    names = [*[_INPUT_PREFIX + name for name in docs.columns], *working_columns]
    return docs.select("*", *working_columns.values()).toDF(*names)


def get_input_columns(df: DataFrame) -> dict[str, Column]:
    """Return the input columns, keyed by their names before :func:`add_working_columns`."""
    return {
        name.removeprefix(_INPUT_PREFIX): F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    }


def restore_input_columns(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns and append ``results``, replacing any columns of the same name."""
    results = results or {}
    passthrough = {
        name: c
        for name, c in get_input_columns(df).items()
        if name.lower() not in results
    }
    result_columns = [column.alias(name) for name, column in results.items()]
    return df.select(*passthrough.values(), *result_columns).toDF(
        *passthrough, *results
    )


def most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Filter a materialised table to at most ``limit`` rows whose ``count`` exceeds a threshold.

    The threshold comes from the histogram of the counts, which for N occurrences has fewer than
    sqrt(2N) rows. A sort with a limit would send ``limit`` rows from every task to a single task.
    """
    histogram = counts_df.groupBy("count").agg(F.count("*").alias("rows")).collect()
    cumulative_rows = 0
    for count, num_rows in sorted(histogram, reverse=True):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts_df.filter(F.col("count") > count)
    return counts_df
