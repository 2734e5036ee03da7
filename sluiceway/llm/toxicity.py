"""Toxicity scoring with a classifier chain over the categories.

Features are words and word prefixes, which match a stem regardless of its suffix. Spark counts them
across all labelled texts, and every feature associated with a category is hashed into a
bounded-width vector. The chain is fitted on those vectors and then applied to every document.
There is no minimum feature frequency: features with weaker evidence are regularized more strongly.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    normalize_words,
    hash_rows,
    hash_strings,
    iter_row_slices,
    run_starts,
    broadcast_model,
    split_words,
    to_struct_array,
    text_udf,
)
from sluiceway.llm.classifier_chain import (
    MapFunction,
    SparseRows,
    fit_chain,
    predict_chain,
)
from sluiceway.llm.corpus import text_or_empty
from sluiceway.workspace import releasing_shuffles, materialize_to_parquet

# Keywords used to derive category labels when annotators provided only an overall flag.
SEED_WORDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "fool",
        "dumb",
        "imbecile",
        "loser",
        "clown",
        "jerk",
    ),
    "contempt": (
        "scum",
        "trash",
        "filth",
        "vermin",
        "worthless",
        "pathetic",
        "disgusting",
    ),
    "threat": ("kill", "murder", "stab", "shoot", "strangle", "hurt"),
}
OTHER_CATEGORY = "other_abuse"
OVERALL_CATEGORY = "toxic"

# Size limits for a single fit. Larger training sets are partitioned and fitted separately.
MAX_TRAINING_ROWS = 100_000
MAX_TRAINING_ENTRIES = 4_000_000
COLUMN_BITS = 20
FOLDS = 5
PENALTY = 0.1

_STEM_LENGTHS = range(4, 8)
# Feature counts are scaled by (evidence / (evidence + _EVIDENCE_SCALE)) ** 2. Smaller inputs need a
# larger weight for the same effect, so regularization suppresses features selected by chance.
_EVIDENCE_SCALE = 40.0
# In a large corpus, even weak associations are significant, e.g. for a language's common words.
_MIN_ODDS_RATIO = 8.0
_MAX_FEATURE_COUNT = 4


@dataclass(frozen=True)
class FeatureColumns:
    """The minimum and maximum hash of the selected features in each column, in ascending order.

    Features whose hashes have the same leading ``COLUMN_BITS`` bits share a column, which bounds
    the width. An unselected feature is a false match only if its hash is within a column's range.
    ``scale``, between 0 and 1, increases with the evidence for the column's strongest feature.
    """

    low: np.ndarray
    high: np.ndarray
    scale: np.ndarray

    def __len__(self) -> int:
        return len(self.low)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column index for each hash, or -1 if there is no match."""
        if not len(self):
            return np.full(len(hashes), -1)
        column = np.minimum(np.searchsorted(self.high, hashes), len(self) - 1)
        return np.where(
            (self.low[column] <= hashes) & (hashes <= self.high[column]), column, -1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: categories in chain order, feature columns, and each classifier's weights."""

    categories: Sequence[str]
    features: FeatureColumns
    chain: Sequence[np.ndarray]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        probabilities = predict_chain(
            _build_feature_rows(texts, self.features), self.chain
        )
        zeros = [np.zeros(len(texts))] * len(self.categories)
        return to_struct_array(dict(zip(self.categories, probabilities or zeros)))


def derive_category_labels(
    labelled_df: DataFrame, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> tuple[DataFrame, list[str]]:
    """Add category labels to rows with only a ``toxic`` flag, and list categories in chain order.

    A toxic text is assigned every category with a matching seed word, or ``other_abuse`` if none
    match. The overall flag comes last so that its classifier can use all the other predictions.
    """
    is_toxic = F.col(OVERALL_CATEGORY).cast("boolean")
    has_seed = {
        category: text_or_empty().rlike(
            r"(?iU)\b(?:\Q" + r"\E|\Q".join(words) + r"\E)s?\b"
        )
        for category, words in seed_words.items()
    }
    categorized_df = labelled_df.withColumns(
        {name: is_toxic & matches for name, matches in has_seed.items()}
    )
    is_other = is_toxic & ~reduce(or_, map(F.col, seed_words))
    return categorized_df.withColumn(OTHER_CATEGORY, is_other), [
        *seed_words,
        OTHER_CATEGORY,
        OVERALL_CATEGORY,
    ]


def train_toxicity_model(
    labelled_df: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    folds: int = FOLDS,
) -> ToxicityModel:
    """Train a classifier chain on rows with a ``text`` and a 0/1 or boolean column per category.

    A null label is unknown and excludes the row from that category's classifier. Rows are
    deduplicated by text, keeping the maximum of each label, so duplicates cannot leak across folds.
    Features and weights are learned from all rows. Above ``max_rows`` rows or
    ``MAX_TRAINING_ENTRIES`` total feature entries, rows are hash-partitioned by text into
    partitions of about that size, and their weights are averaged. With no labelled rows, the model
    predicts probability 0 for every text.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    with releasing_shuffles(labelled_df.sparkSession):
        examples_df = materialize_to_parquet(
            labelled_df.groupBy(text_or_empty().alias("text"))
            .agg(
                *[
                    F.max(labelled_df[c].cast("double")).alias(n)
                    for c, n in zip(categories, label_cols)
                ]
            )
            .dropna(how="all", subset=label_cols),
            "labelled-texts",
        )
        features = _select_features(examples_df, label_cols)
    training_df = _build_training_rows(examples_df, label_cols, features)
    num_rows, num_entries = training_df.agg(
        F.count("*"), F.sum(F.size("entries"))
    ).first()
    if not num_rows:
        return ToxicityModel(categories, features, [])

    num_partitions = math.ceil(
        max(num_rows / max_rows, num_entries / MAX_TRAINING_ENTRIES)
    )
    fit = partial(
        _fit_partition,
        labels=label_cols,
        width=len(features) + 1,
        folds=folds,
        parts=num_partitions,
    )
    if num_partitions == 1:
        chain = fit(
            training_df.toArrow(),
            each=partial(_fit_folds_distributed, labelled_df.sparkSession),
        )
    else:
        chain = _fit_and_average_partitions(
            training_df, fit, num_partitions, len(features) + 1, len(label_cols)
        )
    return ToxicityModel(categories, features, chain)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``p_<category>`` probability column per category and a ``toxic`` flag.

    ``toxic`` is true when the last category's probability is at least ``threshold``. Null or empty
    text is scored as having no words. Duplicate rows and other columns are preserved, and empty
    input produces no rows.
    """
    model_broadcast = broadcast_model(docs_df.sparkSession, model)
    return_type = ", ".join(f"`{category}` double" for category in model.categories)
    scores = text_udf(lambda texts: model_broadcast.value.predict(texts), return_type)(
        text_or_empty()
    )
    probabilities = {f"p_{category}": scores[category] for category in model.categories}
    return docs_df.withColumns(
        {**probabilities, OVERALL_CATEGORY: scores[model.categories[-1]] >= threshold}
    )


def _fit_partition(
    rows: pa.Table,
    labels: Sequence[str],
    width: int,
    folds: int,
    parts: int,
    each: MapFunction = map,
) -> list[np.ndarray]:
    """Fit a chain on one of ``parts`` partitions, dividing the penalty by ``parts``."""
    rows = rows.sort_by("draw")
    entries = rows["entries"].combine_chunks()
    feature_matrix = SparseRows(
        (len(rows), width),
        pc.list_parent_indices(entries).to_numpy(),
        *(field.to_numpy() for field in entries.flatten().flatten()),
    )
    label_matrix = np.column_stack([rows[name].to_numpy() for name in labels])
    return fit_chain(
        feature_matrix,
        label_matrix,
        rows["draw"].to_numpy() % folds,
        PENALTY / parts,
        each,
    )


def _fit_and_average_partitions(
    rows: DataFrame,
    fit: Callable[[pa.Table], list],
    parts: int,
    width: int,
    num_classifiers: int,
) -> list[np.ndarray]:
    """Fit one chain per partition in parallel and average the nonzero weights.

    A feature absent from a partition has weight 0 there, which must not dilute the average.
    """

    def fit_sparse_weights(partition: pa.Table) -> pa.Table:
        tables = []
        for i, weights in enumerate(fit(partition)):
            indices = np.flatnonzero(weights)
            tables.append(
                pa.table(
                    {
                        "link": np.full_like(indices, i),
                        "at": indices,
                        "value": weights[indices],
                    }
                )
            )
        return pa.concat_tables(tables)

    mean_weights = (
        rows.withColumn("part", F.pmod(F.xxhash64("draw"), F.lit(parts)))
        .repartition(parts, "part")
        .groupBy("part")
        .applyInArrow(fit_sparse_weights, "link bigint, at bigint, value double")
        .groupBy("link", "at")
        .agg(F.avg("value"))
        .toArrow()
    )
    classifier_idx, weight_idx, values = (
        column.to_numpy() for column in mean_weights.columns
    )
    chain = np.zeros((num_classifiers, width + num_classifiers))
    chain[classifier_idx, weight_idx] = values
    return [
        weights[: width + 1 + num_preceding]
        for num_preceding, weights in enumerate(chain)
    ]


def _fit_folds_distributed(
    spark: SparkSession, fit: Callable[[int], np.ndarray], folds: range
) -> list:
    """Fit each fold in a separate Spark task and return the weights in fold order."""
    fit_broadcast = broadcast_model(spark, fit)

    def fit_folds(fold_ids: pa.Array) -> pa.Array:
        return pa.array(
            [fit_broadcast.value(fold_id) for fold_id in fold_ids.to_pylist()]
        )

    folds_df = spark.range(len(folds), numPartitions=len(folds))
    fitted = folds_df.withColumn(
        "weights", F.arrow_udf(fit_folds, "array<double>")("id")
    ).toArrow()
    fit_broadcast.unpersist()
    return [weights.values.to_numpy() for weights in fitted.sort_by("id")["weights"]]


def _select_features(examples_df: DataFrame, labels: Sequence[str]) -> FeatureColumns:
    """Select all features that are far more frequent in some category than outside it.

    Each text counts as ``_MAX_FEATURE_COUNT`` trials per feature, so a stem repeated within a few
    texts has more evidence than a word that appears once in each of them.
    """

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            hashes, feature_idx, text_idx, counts = _count_features(batch["text"])
            weights = {
                name: counts * batch[name].fill_null(0).to_numpy()[text_idx]
                for name in labels
            }
            weights["uses"] = counts
            sums = {
                name: np.bincount(feature_idx, values, len(hashes))
                for name, values in weights.items()
            }
            columns = {name: values.astype(float) for name, values in sums.items()}
            yield pa.record_batch({"feature": hashes, **columns})

    num_texts, *positive_counts = examples_df.agg(
        F.count("*"), *map(F.sum, labels)
    ).first()
    evidence = [
        _log_likelihood_ratio(
            F.col(name),
            F.col("uses"),
            _MAX_FEATURE_COUNT * (total or 0),
            _MAX_FEATURE_COUNT * num_texts,
        )
        for name, total in zip(labels, positive_counts)
    ]
    count_cols = [*labels, "uses"]
    scale = (F.col("evidence") / (F.col("evidence") + _EVIDENCE_SCALE)) ** 2
    selected_df = (
        examples_df.mapInArrow(
            count_occurrences,
            ", ".join(["feature bigint", *[f"{n} double" for n in count_cols]]),
        )
        .groupBy("feature")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select("feature", F.greatest(F.lit(0.0), *evidence).alias("evidence"))
        .filter(F.col("evidence") > 0)
        .groupBy(F.shiftright("feature", 64 - COLUMN_BITS).alias("column"))
        .agg(
            F.min("feature").alias("low"), F.max("feature").alias("high"), F.max(scale)
        )
        .drop("column")
    )
    return FeatureColumns(
        *(field.to_numpy() for field in selected_df.toArrow().sort_by("low").columns)
    )


def _log_likelihood_ratio(
    joint_count: Column, feature_count: Column, positives: float, total: int
) -> Column:
    """Return Dunning's log-likelihood ratio if a feature sharply raises the label's odds, else 0."""

    def sum_x_log_x(*counts) -> Column:
        return sum(F.lit(n) * F.log(F.greatest(F.lit(n), F.lit(1))) for n in counts)

    cells = sum_x_log_x(
        joint_count, feature_count - joint_count, positives - joint_count
    )
    cells += sum_x_log_x(total - positives - feature_count + joint_count, total)
    marginals = sum_x_log_x(
        feature_count, total - feature_count, positives, total - positives
    )
    is_predictive = (
        joint_count * (total - positives)
        > _MIN_ODDS_RATIO * (feature_count - joint_count) * positives
    )
    return F.when(is_predictive, 2 * (cells - marginals)).otherwise(0.0)


def _build_training_rows(
    examples_df: DataFrame, labels: Sequence[str], features: FeatureColumns
) -> DataFrame:
    features_broadcast = broadcast_model(examples_df.sparkSession, features)

    def vectorize(texts: pa.Array) -> pa.ListArray:
        matrix = _build_feature_rows(texts, features_broadcast.value)
        order = np.argsort(matrix.row, kind="stable")
        entries = to_struct_array(
            {"column": matrix.column[order], "value": matrix.value[order]}
        )
        return pa.ListArray.from_arrays(
            [*run_starts(matrix.row[order]), len(order)], entries
        )

    entries = text_udf(vectorize, "array<struct<column: bigint, value: double>>")(
        "text"
    )
    text_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    training_df = materialize_to_parquet(
        examples_df.select(text_hash.alias("draw"), entries.alias("entries"), *labels),
        "features",
    )
    features_broadcast.unpersist()
    return training_df


def _build_feature_rows(texts: pa.Array, features: FeatureColumns) -> SparseRows:
    """Build a sparse matrix of scaled feature counts, with a final column for text length."""
    _, feature_idx, text_idx, counts = _count_features(texts, features)
    matrix = SparseRows(
        (len(texts), len(features)),
        text_idx,
        feature_idx,
        counts * features.scale[feature_idx],
    )
    return matrix.with_column(np.sqrt(pc.binary_length(texts).to_numpy() / 1000))


def _count_features(texts: pa.Array, vocabulary: FeatureColumns | None = None) -> tuple:
    """Count features per text and return ``(vocabulary, feature indices, text indices, counts)``.

    ``vocabulary`` defaults to the sorted hashes of all features found. Counts are capped at
    ``_MAX_FEATURE_COUNT``.
    """
    words = split_words(texts)
    word_idx, hashes = _extract_word_features(normalize_words(words.distinct))
    if vocabulary is None:
        vocabulary, feature_idx = np.unique(hashes, return_inverse=True)
    else:
        feature_idx = vocabulary.find(hashes)
    word_idx = word_idx[feature_idx >= 0]
    feature_idx = feature_idx[feature_idx >= 0]

    offsets = np.searchsorted(word_idx, np.arange(len(words.distinct) + 1))
    word_features = pa.ListArray.from_arrays(offsets, feature_idx).take(words.index)
    pairs = (
        words.text[pc.list_parent_indices(word_features).to_numpy()] << 32
        | word_features.flatten().to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return (
        vocabulary,
        pairs & 0xFFFFFFFF,
        pairs >> 32,
        np.minimum(counts, _MAX_FEATURE_COUNT),
    )


def _extract_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index (ascending) and hash of every prefix and whole-word feature."""
    lengths = pc.utf8_length(words).to_numpy()
    stems = [
        pc.utf8_slice_codeunits(words, 0, size).dictionary_encode()
        for size in _STEM_LENGTHS
    ]
    hashes = [hash_strings(stem.dictionary)[stem.indices.to_numpy()] for stem in stems]
    hashes.append(hash_rows([hash_strings(words)]))
    length_mask = lengths[:, None] >= [*_STEM_LENGTHS, 1]
    return np.nonzero(length_mask)[0], np.column_stack(hashes)[length_mask].view(
        np.int64
    )
