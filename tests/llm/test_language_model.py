import math
import shutil
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.llm import count_blocks, hash_arrays, language_model, queries
from sluiceway.llm.corpus import read_corpus_table
from tests.llm.samples import (
    assert_extras_unchanged,
    lowered,
    generate_text,
    table,
    split_into_words,
)

START, END = 0, 1


class ReferenceModel:
    """Pure-Python reference n-gram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        self.levels = []
        for _ in range(order):
            contexts = defaultdict(lambda: [0, 0.0])
            discounts = self.discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                contexts[ngram[:-1]][0] += count
                contexts[ngram[:-1]][1] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, dict(contexts), discounts))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discounts(n: Counter):
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = (
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            )
            if min(estimates) > 0:
                return (0, *estimates)
        return (0, *language_model.FALLBACK_DISCOUNTS)

    def grams(self, text):
        tokens = [*[START] * (self.order - 1), *split_into_words(lowered(text)), END]
        return list(zip(*[tokens[shift:] for shift in range(self.order)]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        counts, contexts, discounts = self.levels[len(ngram) - 1]
        total, backoff_mass = contexts.get(ngram[:-1], (1, 1))
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / total

    def assert_scores(self, row) -> None:
        ngrams = self.grams(row["text"])
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        denominator = self.tokens.total() + len(self.tokens) + 1
        assert (row["n_tokens"], row["n_known"]) == (
            len(ngrams),
            sum(map(bool, counts)),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 1) / denominator) for c in counts)
        )
        assert row["score"] == pytest.approx(
            sum(math.log10(self.probability(g)) for g in ngrams)
        )


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 10**6), (2, 10**6), (3, 40_000), (5, 10**5)]
)
def test_scores_match_reference_model(
    spark, docs, rows, monkeypatch, order, shard_bytes
):
    monkeypatch.setattr(count_blocks, "ENTRIES_AT_ONCE", 3000)
    model = language_model.train_language_model(docs, None, order, shard_bytes)
    reference = ReferenceModel([text for _, text in rows], order)
    unseen = [
        (200, generate_text(200)),
        (201, "never seen ba de words"),
        (202, "<s> </s> ba"),
    ]
    scored = language_model.score_documents(
        table(spark, rows + unseen, True), model
    ).collect()
    assert (
        len(scored) == len(rows + unseen)
        and model.train_tokens == reference.tokens.total()
    )
    for row in scored:
        reference.assert_scores(row)
    assert_extras_unchanged(scored, "score")


@pytest.mark.parametrize(
    "context", [(START, START), ("ba", "de"), ("unseen", "ba"), ("x", "y")]
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceModel([generate_text(seed, 400) for seed in range(20)], 3)
    total = sum(
        reference.probability((*context, token))
        for token in [*reference.tokens, "unknown"]
    )
    assert total == pytest.approx(1)


def test_saved_model_can_be_copied_and_loaded(spark, docs, tmp_path):
    trained = language_model.train_language_model(docs, str(tmp_path / "model"))
    shutil.copytree(tmp_path / "model", tmp_path / "copy")
    loaded = language_model.LanguageModel.load(spark, str(tmp_path / "copy"))
    texts = pa.array([generate_text(1), generate_text(300)])
    assert loaded.score_texts(texts) == trained.score_texts(texts)
    with pytest.raises(FileExistsError):
        language_model.train_language_model(docs, str(tmp_path / "model"))


def test_sharded_lookup_matches_only_stored_keys(tmp_path):
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 20_000, np.uint64)
    stored_hashes = hashes[:10_000]
    rows = rng.integers(1, 99, (5, 2))
    row_indices = rng.integers(0, 5, 10_000)
    count_table = hash_arrays.ShardedCountTable(f"file:{tmp_path}", 7, 2)
    for shard, indices in hash_arrays.group_by_shard(stored_hashes, 7):
        count_table.write_shard(
            shard, stored_hashes[indices], rows, row_indices[indices]
        )
    actual = count_table.look_up(hashes)
    assert (
        np.array_equal(actual[:10_000], rows[row_indices]) and not actual[10_000:].any()
    )


def test_empty_tables(docs, no_docs):
    model = language_model.train_language_model(no_docs)
    assert language_model.score_documents(no_docs, model).collect() == []
    scored = language_model.score_documents(docs, model).collect()
    assert {(row["n_known"], row["score"]) for row in scored} == {(0, 0)}


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    report = (
        queries.language_model_scores(spark, sample_dir).join(docs, "doc_id").collect()
    )
    reference = ReferenceModel(
        [row["text"] for row in report if not row["held_out"]], 3
    )
    for row in report:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2)
        reference.assert_scores(row)
    assert {row["train_tokens"] for row in report} == {reference.tokens.total()}
    held_out = [row for row in report if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
