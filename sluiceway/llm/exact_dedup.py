"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Hashes are counted first, and only texts with a duplicate hash are compared. Map-side aggregation
reduces each task's duplicates to one row before the shuffle, so groups can be of any size. If the
duplicate hashes fit in a broadcast, no other text is shuffled; otherwise a salted join is used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.corpus import (
    first_value_by_id,
    restore_input_columns,
    add_working_columns,
    get_input_columns,
)
from sluiceway.operators.joins import join_by_size
from sluiceway.workspace import materialize_to_parquet

TextFunction = Callable[[Column], Column]


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    keep: str = "smallest",
    content_hash: TextFunction = F.md5,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document.

    Rows whose texts are byte-identical after ``normalise`` form a group; null and empty texts share
    one. ``keep_id`` is the group's "smallest" or "largest" id, and is null only if all ids are.
    Duplicate rows each count towards ``group_size``, and ``kept`` is true for every row whose id
    is ``keep_id``. Other columns pass through, and empty input returns no rows.
    """
    hashed_df, duplicate_hashes_df = _hash_contents(docs, normalise, content_hash)
    keep_id = first_value_by_id(F.col("doc_id"), F.col("doc_id"), keep)
    groups_df = materialize_to_parquet(
        join_by_size(hashed_df, duplicate_hashes_df, ["hash"], "left_semi")
        .groupBy("hash", "content")
        .agg(keep_id.alias("keep_id"), F.count("*").alias("group_size")),
        "copy-groups",
    )
    # If the byte comparison found no hash collisions, the hash alone is a sufficient join key.
    join_keys = (
        ["hash"] if _find_duplicate_hashes(groups_df).isEmpty() else ["hash", "content"]
    )
    marked_df = join_by_size(
        hashed_df,
        groups_df.select(*join_keys, "keep_id", "group_size"),
        join_keys,
        "left",
    )
    canonical_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    return restore_input_columns(
        marked_df,
        {
            "keep_id": canonical_id,
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": canonical_id.eqNullSafe(F.col("doc_id")),
        },
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction | None = None,
    keep: str = "smallest",
    content_hash: TextFunction = F.md5,
) -> DataFrame:
    """Return exactly one unchanged row per group, as defined by :func:`mark_exact_duplicates`.

    If several rows in a group have the id to keep, including identical rows, only one is retained.
    """
    hashed_df, duplicate_hashes_df = _hash_contents(docs, normalise, content_hash)
    # Recompute the content after the join to avoid shuffling both the raw and normalised text.
    hashed_df = join_by_size(
        hashed_df.drop("content"), duplicate_hashes_df, ["hash"], "left"
    )
    columns = get_input_columns(hashed_df)
    canonical_row = first_value_by_id(
        F.struct(*columns.values()), F.col("doc_id"), keep, columns["text"]
    )
    deduplicated_df = (
        hashed_df.filter(F.col("count").isNotNull())
        .groupBy("hash", _normalized_content(columns["text"], normalise))
        .agg(canonical_row.alias("row"))
        .select("row.*")
    )
    return restore_input_columns(hashed_df.filter(F.col("count").isNull())).union(
        restore_input_columns(deduplicated_df)
    )


def _hash_contents(
    docs: DataFrame, normalise: TextFunction | None, content_hash: TextFunction
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``content`` and ``hash`` added, and the materialised duplicate hashes."""
    df = add_working_columns(
        docs,
        doc_id=F.col("doc_id"),
        content=_normalized_content(F.col("text"), normalise),
    )
    df = df.withColumn("hash", content_hash(F.col("content")))
    return df, materialize_to_parquet(_find_duplicate_hashes(df), "repeated-hashes")


def _normalized_content(text: Column, normalise: TextFunction | None) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (normalise(text) if normalise else text).cast("binary")


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return df.groupBy("hash").count().filter(F.col("count") > 1)
