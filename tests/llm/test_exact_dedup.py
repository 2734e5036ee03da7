from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluiceway.definitions import load_sql_definition
from sluiceway.llm import exact_dedup, queries
from sluiceway.llm.corpus import lower_ascii
from tests.comparison import assert_matches_sql
from tests.llm.samples import assert_extras_unchanged, lowered


def colliding_hash(content):
    return F.md5((F.length(content) % 2).cast("string"))


def reference_groups(rows, normalise, choose) -> dict:
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[normalise(text)].append(doc_id)
    return {
        content: (
            choose((i for i in doc_ids if i is not None), default=None),
            len(doc_ids),
        )
        for content, doc_ids in ids_by_content.items()
    }


CASES = [
    ({}, lambda text: text or "", min),
    ({"normalise": lower_ascii, "keep": "largest"}, lowered, max),
    ({"normalise": lower_ascii, "content_hash": colliding_hash}, lowered, min),
]


@pytest.mark.parametrize(("options", "normalise", "choose"), CASES)
def test_marked_duplicates_match_reference(docs, rows, options, normalise, choose):
    groups = reference_groups(rows, normalise, choose)
    marked = exact_dedup.mark_exact_duplicates(docs, **options).collect()
    assert Counter((row["doc_id"], row["text"]) for row in marked) == Counter(rows)
    for row in marked:
        assert (row["keep_id"], row["group_size"]) == groups[normalise(row["text"])]
        assert row["kept"] == (row["doc_id"] == row["keep_id"])
    assert_extras_unchanged(marked, "keep_id", "group_size", "kept")


@pytest.mark.parametrize(("options", "normalise", "choose"), CASES)
def test_keeps_one_row_per_duplicate_group(docs, rows, options, normalise, choose):
    deduplicated = exact_dedup.drop_exact_duplicates(docs, **options).collect()
    groups = reference_groups(rows, normalise, choose)
    assert Counter(
        (normalise(row["text"]), row["doc_id"]) for row in deduplicated
    ) == Counter((content, keep_id) for content, (keep_id, _) in groups.items())
    assert_extras_unchanged(deduplicated)


def test_deduplicates_skewed_corpus_without_broadcast(hot_docs, as_if_huge):
    marked = exact_dedup.mark_exact_duplicates(hot_docs)
    assert dict(marked.groupBy("group_size").count().collect()) == {
        1: 42_000,
        21_000: 21_000,
    }
    deduplicated = (
        exact_dedup.drop_exact_duplicates(hot_docs).select("doc_id").collect()
    )
    assert sorted(row[0] for row in deduplicated) == [
        n for n in range(63_000) if n % 3 or n == 0
    ]


def test_empty_table(no_docs):
    assert exact_dedup.mark_exact_duplicates(no_docs).collect() == []
    assert exact_dedup.drop_exact_duplicates(no_docs).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    report = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(report, load_sql_definition("exact_copies"), sample_dir)
