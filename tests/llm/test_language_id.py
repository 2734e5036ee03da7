from collections import Counter

import pytest
import regex

from sluiceway.llm import language_id, queries
from sluiceway.llm.corpus import read_corpus_table
from tests.llm.samples import assert_extras_unchanged, collect_multiset, generate_text

SYLLABLES = {
    "aa": "ba de fi go hu".split(),
    "bb": "zä kö le mi ßu".split(),
    "cc": list("где漢𐐀"),
}
LABELLED = [
    *[
        (lang, generate_text(n, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ],
    (None, "no label"),
    ("aa", None),
    ("digits", "123"),
]


def reference_profile(texts, size: int) -> list[str]:
    counts = Counter()
    for word in regex.findall(r"[\pL\pM]+", " ".join(text or "" for text in texts)):
        padded = f" {''.join(character.lower()[0] for character in word)} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(text, profiles, size: int) -> tuple[str, float]:
    if not regex.search(r"\pL", text or ""):
        return "und", 0
    doc_profile = reference_profile([text], size)
    distance, lang = min(
        (
            sum(
                abs(rank - ngrams.index(g)) if g in ngrams else size
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (size * len(doc_profile)))


@pytest.mark.parametrize("size", [25, language_id.PROFILE_SIZE])
def test_profiles_and_predictions_match_reference(spark, docs, rows, size):
    labelled_df = spark.createDataFrame(LABELLED, "lang string, text string")
    profiles = language_id.train_language_profiles(labelled_df, size)
    assert profiles == {
        lang: reference_profile(
            [text for label, text in LABELLED if label == lang], size
        )
        for lang in SYLLABLES
    }
    predictions = language_id.identify_languages(docs, profiles, size).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row["lang_pred"], row["score"]) == reference_prediction(
            row["text"], profiles, size
        )
    assert_extras_unchanged(predictions, "score")


def test_breaks_ties_alphabetically(docs):
    predictions = language_id.identify_languages(docs, {"yy": ["a"], "xx": ["a"]})
    assert set(collect_multiset(predictions, "lang_pred")) == {("xx",), ("und",)}


def test_empty_tables(docs, no_docs):
    profiles = language_id.train_language_profiles(
        no_docs.selectExpr("text", "text AS lang")
    )
    assert set(
        collect_multiset(language_id.identify_languages(docs, profiles), "lang_pred")
    ) == {("und",)}
    assert language_id.identify_languages(no_docs, {"xx": ["a"]}).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in held_out_df.collect()]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.95 * len(is_correct)
