"""Jobs that run each operator on a directory of tables, using the production settings.

Each job returns a per-document report. Where an operator's full output is large, such as token ids
or archives, the report contains a digest of it so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm import (
    bpe,
    exact_dedup,
    language_id,
    language_model,
    packing,
    quality,
    simhash,
    toxicity,
    warc,
)
from sluiceway.llm.corpus import (
    lower_ascii,
    read_corpus_table,
    resolve_tokenizer_path,
    text_or_empty,
)
from sluiceway.operators.joins import join_lookup
from sluiceway.workspace import (
    new_scratch_path,
    new_output_path,
    materialize_to_parquet,
)

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of both results."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS, tokenizer_dir))
    token_ids = F.col("ids")
    return bpe.encode_documents(_read_texts(spark, data_dir), ranks).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json(token_ids), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(token_ids, ranks), 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the smallest id in its near-duplicate cluster."""
    return simhash.cluster_near_duplicates(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main text metrics, filter result and quality score."""
    metrics_df = materialize_to_parquet(
        quality.add_quality_metrics(_read_texts(spark, data_dir)).drop("text"),
        "measures",
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_cols = ("base_failed", "kept", "quality")
    return quality.score_quality(metrics_df).select(
        "doc_id", *metric_cols, *result_cols
    )


def warc_revisits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, deduplicate payloads, and report the records read from the result."""
    crawl_path = new_scratch_path(spark, "crawl")
    deduplicated_path = output_dir or new_output_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), crawl_path)
    warc.deduplicate_archive(
        spark, crawl_path, deduplicated_path, min_bytes=0, keep="largest"
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original.page_id"))
    return warc.resolve_revisits(warc.read_headers(spark, deduplicated_path)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case. The largest id is kept."""
    digest = F.sha2(lower_ascii(text_or_empty()), 256)
    docs = _read_texts(spark, data_dir).withColumn("text_sha256", digest)
    return exact_dedup.mark_exact_duplicates(docs, lower_ascii, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and report each document's toxicity flag and category probabilities."""
    docs = _read_texts(spark, data_dir)
    labels = (
        read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    )
    train_docs, categories = toxicity.derive_category_labels(
        join_lookup(docs, labels, ["doc_id"])
    )
    model = toxicity.train_toxicity_model(train_docs, categories)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "toxic", *[f"p_{category}" for category in reversed(categories)]
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences, and report each chunk with a checksum of its tokens."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    docs = _read_texts(spark, data_dir)
    return packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, path=output_dir
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language after training on 4/5 of them. The rest are ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    profiles = language_id.train_language_profiles(docs.filter(~F.col("held_out")))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all documents with a language model trained on 6/7 of them. The rest are ``held_out``."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(2, 7))
    model = language_model.train_language_model(
        docs.filter(~F.col("held_out")), output_dir
    )
    return language_model.score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` in a deterministic split. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
