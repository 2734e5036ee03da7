"""The abusive texts in this file are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluiceway.llm import classifier_chain, queries, toxicity
from sluiceway.llm.corpus import read_corpus_table
from tests.llm.samples import assert_extras_unchanged, generate_text, table

TOXIC_TEXTS = {
    "insult": "Idiot, moron!",
    "contempt": "worthless scum",
    "threat": "kill stab",
}


def example(number: int) -> tuple[str, str | None]:
    """Generate a (text, category) pair. Abuse with no seed word uses a stem plus random suffixes."""
    category = [*TOXIC_TEXTS, "other_abuse", *[None] * 6][number % 10]
    suffixes = [
        "".join(random.Random(number + n).choices("aeiklmnost", k=4)) for n in (0, 1000)
    ]
    toxic_text = TOXIC_TEXTS.get(
        category, " ".join(f"grxl{suffix}" for suffix in suffixes)
    )
    return f"{generate_text(number, 40)} {toxic_text if category else ''}", category


def dense_to_sparse_rows(matrix: np.ndarray) -> classifier_chain.SparseRows:
    row_idx, col_idx = np.nonzero(matrix)
    return classifier_chain.SparseRows(
        matrix.shape, row_idx, col_idx, matrix[row_idx, col_idx]
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (text, int(category is not None)) for text, category in map(example, range(400))
    ]
    rows += [(None, 0), ("", None), rows[0], rows[0]]
    return toxicity.derive_category_labels(
        spark.createDataFrame(rows, "text string, toxic int")
    )


@pytest.mark.parametrize("max_rows", [250, toxicity.MAX_TRAINING_ROWS])
def test_predicts_categories_for_unseen_texts(spark, labelled, max_rows):
    model = toxicity.train_toxicity_model(*labelled, max_rows=max_rows)
    held_out_df = table(
        spark, [(doc_id, example(doc_id)[0]) for doc_id in range(400, 500)]
    )
    for row in toxicity.score_toxicity(held_out_df, model).collect():
        category = example(row["doc_id"])[1]
        assert row["toxic"] == (category is not None)
        predicted_categories = [
            name for name in model.categories[:-1] if row[f"p_{name}"] >= 0.5
        ]
        assert predicted_categories == ([category] if category else [])


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_features(spark):
    rng = random.Random(6)
    long_text = " ".join("".join(rng.choices("bcdfhjpqvwyz", k=8)) for _ in range(800))
    rows = [
        (text, int(category is not None)) for text, category in map(example, range(400))
    ]
    rows += [(f"{long_text} {i}", 1) for i in range(100)]
    train_df = spark.createDataFrame(rows, "text string, abuse int")
    model = toxicity.train_toxicity_model(train_df, ["abuse"])
    texts, categories = zip(*map(example, range(400, 500)))
    flagged = model.predict(pa.array(texts)).field("abuse").to_numpy() >= 0.5
    assert flagged.tolist() == [category is not None for category in categories]


def test_learns_all_toxic_terms_with_hash_collisions_and_partitioned_training(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "COLUMN_BITS", 4)
    words = [f"q{letter}" for letter in "abcdefghijklmnopqrst"]
    rows = [(word + "!" * marks, 1) for word in words for marks in range(10)]
    # Clean texts contain no words: with so few hash buckets, any word could collide with a toxic term.
    rows += [("".join(marks), 0) for marks in product(".,;:", repeat=5)]
    train_df = spark.createDataFrame(rows, "text string, abuse int")
    model = toxicity.train_toxicity_model(train_df, ["abuse"], max_rows=100)
    assert len(model.features) <= 16
    flagged = model.predict(pa.array([*words, ""])).field("abuse").to_numpy() >= 0.5
    assert flagged.tolist() == [True] * len(words) + [False]


def test_scores_edge_case_rows_as_non_toxic(docs, rows, labelled):
    scored_rows = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(*labelled)
    ).collect()
    assert [row["toxic"] for row in scored_rows] == [False] * len(rows)
    assert_extras_unchanged(scored_rows, "toxic")


def test_classifier_chain_learns_xor_unlike_single_linear_model():
    inputs = np.random.default_rng(1).integers(0, 2, (400, 2)).astype(float)
    and_labels = inputs.prod(axis=1)
    xor_labels = inputs.sum(axis=1) % 2
    fold_ids = np.arange(400) % 5

    def compute_accuracy(*labels):
        chain = classifier_chain.fit_chain(
            dense_to_sparse_rows(inputs), np.column_stack(labels), fold_ids, 0.1
        )
        predicted = classifier_chain.predict_chain(dense_to_sparse_rows(inputs), chain)[
            -1
        ]
        return np.mean((predicted > 0.5) == xor_labels)

    assert compute_accuracy(xor_labels) < 0.8
    assert compute_accuracy(and_labels, xor_labels) == 1


def test_out_of_fold_probabilities_have_no_label_leakage():
    labels = np.arange(100) % 2.0
    one_hot_features = dense_to_sparse_rows(np.eye(100))
    fold_ids = np.arange(100) % 5
    in_sample, out_of_fold = classifier_chain.cross_fit(
        one_hot_features, labels, fold_ids, 0.01
    )
    assert np.array_equal(in_sample > 0, labels)
    assert out_of_fold == pytest.approx(0.5)


def test_empty_training_set_flags_nothing_as_toxic(docs, no_docs):
    model = toxicity.train_toxicity_model(
        no_docs.withColumn("abuse", F.lit(1)), ["abuse"]
    )
    assert toxicity.score_toxicity(docs, model).where("toxic OR p_abuse > 0").isEmpty()
    assert toxicity.score_toxicity(no_docs, model).collect() == []


def test_recall_per_language_with_few_labels(spark, sample_dir):
    stems = "idiot|moron|stupid|loser|clown|scum|trash|worthless|pathetic|disgusting"
    stems += "|achlich|achkeit|réeux|réê|bomente|boco"
    docs = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id",
        "lang",
        F.regexp_count("text", F.lit(rf"(?iU)\b(?:{stems})")).alias("abusive"),
    )
    rows = queries.toxicity_scores(spark, sample_dir).join(docs, "doc_id").toPandas()
    recall = rows[rows["abusive"] >= 3].groupby("lang")["toxic"].mean().to_dict()
    assert set(recall) == {"de", "en", "es", "fr"}
    assert min(recall.values()) >= 0.75, recall
    assert rows[rows["abusive"] == 0]["toxic"].mean() <= 0.01


def test_held_out_precision_and_recall_on_sample(spark, large_sample_dir, tmp_path):
    labels = read_corpus_table(spark, large_sample_dir, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    labels.where(~is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    ground_truth_df = labels.where(is_held_out).selectExpr(
        "doc_id", "toxic = 1 AS labelled"
    )
    rows = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    true_positives = sum(row["toxic"] and row["labelled"] for row in rows)
    assert true_positives >= 0.9 * sum(row["labelled"] for row in rows)
    assert true_positives >= 0.95 * sum(row["toxic"] for row in rows)
