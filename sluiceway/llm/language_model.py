"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998).

    P(w | h) = (c(hw) - D(c(hw)) + (D1 N1(h) + D2 N2(h) + D3 N3+(h)) P(w | h')) / c(h)

Here h' is h without its first word. Below the highest order, c is the continuation count: the
number of distinct words that precede an n-gram. The recursion ends in a uniform distribution over
the vocabulary plus one unknown token. The model is not pruned or quantised: it stores every
training n-gram, at eight bytes each.

Scoring needs no shuffle, so it scales to any amount of text. Every worker memory-maps the whole
model, which is about as large as its training text, so that text should fit on a worker's disk.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway import storage
from sluiceway.llm.batches import hash_rows, to_struct_array, text_udf
from sluiceway.llm.corpus import text_or_empty
from sluiceway.llm.ngram_counts import (
    COUNT,
    OFTEN,
    REPEATED,
    START_TOKEN,
    TOTAL,
    TWICE,
    NgramTables,
    Tokens,
    count_ngrams,
)
from sluiceway.workspace import new_output_path

ORDER = 3
TEXT_BYTES_PER_SHARD = 5 * 1024 * 1024
# Used when an order's counts are too sparse, or too unlike natural text, to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Every text slice shuffles a block to every shard. Once this shard count is reached, shards grow in
# size by up to this factor before more are added.
_ENOUGH_SHARDS, _SHARD_GROWTH = 256, 8
_METADATA_FILE = "model.json"
_SCORE_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_SUMMARY_FIELDS = ("total", "distinct", "n1", "n2", "n3", "n4")


@dataclass(frozen=True)
class LanguageModel:
    """Stored count tables with a summary of each: total count, distinct keys and counts of counts."""

    tables: NgramTables
    words: dict[str, int]
    grams: Sequence[dict[str, int]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        metadata = json.loads(storage.read_text(spark, f"{path}/{_METADATA_FILE}"))
        model_dir = storage.qualify_path(spark, path)
        tables = NgramTables.at(
            model_dir, metadata["name"], len(metadata["grams"]), metadata["shards"]
        )
        return cls(
            _distribute_tables(spark, tables), metadata["words"], metadata["grams"]
        )

    @property
    def train_tokens(self) -> int:
        return self.words["total"]

    def score_texts(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.of(texts)
        token_ids, counts = self.tables.vocabulary.look_up(tokens.hashes).T
        laplace_log_probs = np.log10(
            (counts + 1) / (self.train_tokens + self.words["distinct"] + 1)
        )
        per_token = {
            "n_tokens": np.ones(len(tokens.index), np.int64),
            "n_known": np.sign(counts)[tokens.index],
            "base_score": laplace_log_probs[tokens.index],
            "score": np.log10(self._probabilities(tokens, token_ids)),
        }
        return to_struct_array(
            {k: np.add.reduceat(v, tokens.firsts) for k, v in per_token.items()}
        )

    def _probabilities(self, tokens: Tokens, token_ids: np.ndarray) -> np.ndarray:
        """Return the interpolated probability of each token.

        A token's context is the n-gram ending just before it, so one lookup per order is enough.
        """
        columns = tokens.grams(token_ids, len(self.grams))
        total, distinct, n1, n2, *_ = (self.grams[0][name] for name in _SUMMARY_FIELDS)
        context = np.array([[0, total, total - n1, n2, distinct - n1 - n2]])
        probability = np.full(len(tokens.index), 1 / (self.words["distinct"] + 1))
        for order, (table, summary) in enumerate(zip(self.tables.grams, self.grams), 1):
            if order == 1:
                counts = table.look_up(hash_rows([token_ids])).take(
                    tokens.index, axis=0
                )
            else:
                counts = table.look_up(hash_rows(columns[-order:]))
            discount = np.array([0, *discounts(summary)])
            discounted_counts = (
                counts[:, COUNT] - discount[np.minimum(counts[:, COUNT], 3)]
            )
            total = context[:, TOTAL]
            successor_counts = (
                total - context[:, REPEATED],
                context[:, TWICE],
                context[:, OFTEN],
            )
            backoff_mass = sum(d * n for d, n in zip(discount[1:], successor_counts))
            np.divide(
                discounted_counts + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            context = tokens.before(
                counts, table.look_up(hash_rows(np.full((order, 1), START_TOKEN)))
            )
        return probability


def train_language_model(
    docs: DataFrame,
    path: str | None = None,
    order: int = ORDER,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> LanguageModel:
    """Train a model on the full texts and save it to a new ``path`` (default: in the shared folder).

    Each text is tokenised into words, with A-Z lowercased, followed by an end token. A null or
    empty text has only the end token. Duplicate rows are each counted. Empty input produces a model
    with an empty vocabulary, which assigns probability 1 to the unknown token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    model_dir = storage.qualify_path(
        spark, path or new_output_path(spark, "language-model")
    )
    if storage.exists(spark, f"{model_dir}/{_METADATA_FILE}"):
        raise FileExistsError(model_dir)
    texts_df = docs.select(text_or_empty().alias("text"))
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    base_num_shards = total_bytes // text_bytes_per_shard + 1
    num_shards = max(
        min(base_num_shards, _ENOUGH_SHARDS), base_num_shards // _SHARD_GROWTH
    )

    name = count_ngrams(texts_df, model_dir, order, num_shards)
    tables = _distribute_tables(
        spark, NgramTables.at(model_dir, name, order, num_shards)
    )
    vocab_summary, *ngram_summaries = _summarise(spark, tables)
    metadata = {
        "name": name,
        "shards": num_shards,
        "words": vocab_summary,
        "grams": ngram_summaries,
    }
    storage.write_text(spark, f"{model_dir}/{_METADATA_FILE}", json.dumps(metadata))
    return LanguageModel(tables, vocab_summary, ngram_summaries)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the full text including its end token. ``base_score`` is
    the same under a unigram model with Laplace (add-one) smoothing. A null or empty text is scored
    as the end token alone. Duplicate rows are preserved, other columns pass through, and empty
    input returns no rows.
    """
    return_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SCORE_TYPES.items()
    )
    scores = text_udf(model.score_texts, return_schema)(text_or_empty())
    perplexity = F.pow(F.lit(10), -scores["score"] / scores["n_tokens"])
    return docs.withColumns(
        {**{name: scores[name] for name in _SCORE_TYPES}, "perplexity": perplexity}
    )


def discounts(summary: dict[str, int]) -> tuple[float, ...]:
    """Estimate the Kneser-Ney discounts for counts of 1, 2 and 3+ from an order's counts of counts."""
    n = [None, *(summary[f"n{count}"] for count in range(1, 5))]
    if 0 in n:
        return FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    estimated = tuple(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS


def _distribute_tables(spark: SparkSession, tables: NgramTables) -> NgramTables:
    for table in (tables.vocabulary, *tables.grams):
        table.distribute(spark)
    return tables


def _summarise(spark: SparkSession, tables: NgramTables) -> list[dict[str, int]]:
    """Return summary statistics for the vocabulary, followed by those for each n-gram order."""
    table_columns = [
        (tables.vocabulary, 1),
        *[(table, COUNT) for table in tables.grams],
    ]

    def summarise_shard(shard: int) -> Iterator[dict[str, int]]:
        for table_index, (table, column) in enumerate(table_columns):
            rows, keys_per_row = table.tally(shard)
            count = rows[:, column]
            weights = [count, count > 0, *(count == k for k in range(1, 5))]
            yield {
                "table": table_index,
                **{n: int(keys_per_row @ w) for n, w in zip(_SUMMARY_FIELDS, weights)},
            }

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield pa.RecordBatch.from_pylist(list(summarise_shard(shard)))

    summary_df = (
        spark.range(tables.vocabulary.shards)
        .mapInArrow(
            summarise_partition,
            ", ".join(f"`{name}` bigint" for name in ("table", *_SUMMARY_FIELDS)),
        )
        .groupBy("table")
        .sum(*_SUMMARY_FIELDS)
    )
    return [dict(zip(_SUMMARY_FIELDS, row[1:])) for row in sorted(summary_df.collect())]
