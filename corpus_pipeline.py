"""Pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, data_dir)``. Its output is written to shared storage as Parquet and
read back as the next stage's input, so losing an executor recomputes at most one stage's tasks.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.llm import exact_dedup, packing, quality, secret_scan, simhash
from sluiceway.llm.batches import set_arrow_batch_size
from sluiceway.llm.corpus import lower_ascii, read_corpus_table, resolve_tokenizer_path
from sluiceway.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from sluiceway.workspace import new_scratch_path, own_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop likely low-quality, too short (including null and empty) or repetitive documents."""
    set_arrow_batch_size(spark)
    return quality.filter_by_quality(docs)


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts count as duplicates of each other, as do repeated rows.
    """
    return exact_dedup.drop_exact_duplicates(docs, lower_ascii, keep="largest")


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Null texts and texts with no words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text changed. No rows are dropped."""
    return secret_scan.redact_secrets(
        docs, secret_scan.common_words(docs), length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into power-of-two-length sequences. Null text yields only the end token."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequences for the ``documents`` table. An empty table yields no rows."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        path = new_scratch_path(spark, name)
        with own_scratch(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.schema(docs.schema).parquet(path)
    return final_stage(spark, docs, data_dir)
