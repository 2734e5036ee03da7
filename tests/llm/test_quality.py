import re
from collections import Counter

import numpy as np
import pytest

from sluiceway.llm import quality, queries
from sluiceway.llm.corpus import read_corpus_table
from tests.llm.samples import (
    assert_extras_unchanged,
    collect_multiset,
    generate_text,
    table,
    split_into_words,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def assert_base_matches_reference(row) -> None:
    counts = reference_counts(row["text"])
    assert tuple(row[name] for name in BASE_COUNTS) == counts
    assert row["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    assert row["kept"] == (not row["base_failed"] and row["quality"] >= 0.5)


def generate_corrupted_text(seed: int) -> str:
    """Generate text with one of three types of corruption, selected by the seed."""
    words = generate_text(seed).split()
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def test_quality_metrics_match_reference(spark, rows):
    repetitive_rows = [
        (50, "a\n\n \n \na\na \r\na\n<b> & #"),
        (51, "x " * 8),
        (52, "x " * 9),
        (53, f"{generate_text(1, 9)} {generate_text(2, 42)} {generate_text(1, 9)}"),
        (54, f"{generate_text(1, 9)} {generate_text(2, 41)} {generate_text(1, 9)}"),
    ]
    docs = table(spark, rows + repetitive_rows, clashing=True)
    scored_rows = quality.score_quality(quality.add_quality_metrics(docs)).collect()
    assert len(scored_rows) == len(rows + repetitive_rows)
    for row in scored_rows:
        assert_base_matches_reference(row)
    assert_extras_unchanged(scored_rows, "kept", "quality", "n_words")

    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_multiset(filtered_df, "doc_id", "text") == Counter(
        (r[0], r[1]) for r in scored_rows if r["kept"]
    )


def test_estimates_rule_accuracies_without_labels():
    rng = np.random.default_rng(1)
    sensitivity = np.array([0.95, 0.9, 0.99, 0.7, 0.85])
    specificity = np.array([0.9, 0.6, 0.5, 0.8, 0.75])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, sensitivity, specificity
    )
    votes = np.where(is_good == is_correct, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.estimate_accuracies(quality.RULES[:5], patterns, counts)
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.015)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.015)


@pytest.mark.parametrize("bad", [0, 60, 450])
def test_filter_drops_corrupted_docs_and_tolerates_one_failed_rule(spark, bad):
    clean = [(doc_id, generate_text(doc_id)) for doc_id in range(280)]
    unpunctuated = [
        (doc_id, generate_text(doc_id).replace(".", "")) for doc_id in range(280, 300)
    ]
    corrupted = [
        (doc_id, generate_corrupted_text(doc_id)) for doc_id in range(300, 300 + bad)
    ]
    filtered_df = quality.filter_by_quality(
        table(spark, clean + unpunctuated + corrupted)
    )
    assert sorted(row["doc_id"] for row in filtered_df.collect()) == list(range(300))


def test_empty_table(no_docs):
    assert quality.score_quality(quality.add_quality_metrics(no_docs)).collect() == []
    assert quality.filter_by_quality(no_docs).collect() == []


def test_sample_verdicts_match_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    report = queries.quality_verdicts(spark, sample_dir).join(docs, "doc_id")
    rows = report.join(
        labels.selectExpr("doc_id", "quality = 1 AS good"), "doc_id"
    ).collect()
    for row in rows:
        assert_base_matches_reference(row)
    label_matches = [
        row["kept"] == row["good"] for row in rows if not row["base_failed"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
