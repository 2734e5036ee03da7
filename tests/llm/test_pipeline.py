from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sluiceway.llm import queries
from sluiceway.llm.corpus import resolve_tokenizer_path
from tests.llm.samples import assert_extras_unchanged, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run(spark, data_dir, texts: dict) -> dict[int, str]:
    """Run the pipeline and decode its packed segments back to text, keyed by document ID."""
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, str(data_dir)).orderBy("start").collect():
        tokens_by_doc.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["tokens"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    assert all(
        tokens[-1] == queries.END_OF_DOCUMENT for tokens in tokens_by_doc.values()
    )
    return {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 3000 if doc_id == 2 else 120)
        for doc_id in range(40)
    }
    # The low-quality text and the credential are synthetic test data.
    dirty_texts = {
        50: "$$$ ".join(generate_text(50).split()),
        51: None,
        52: clean_texts[1].lower(),
        53: clean_texts[2] + " Appended.",
        54: f"{generate_text(54)} password = Zq81-kkT0p here.",
    }
    expected = clean_texts | {
        52: dirty_texts[52],
        54: f"{generate_text(54)} password = [SECRET] here.",
    }
    del expected[1]
    assert run(spark, tmp_path, clean_texts | dirty_texts) == expected


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, {}) == {}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_return_unmodified_subset_of_edge_case_rows(
    spark, docs, rows, name, stage
):
    result = stage(spark, docs, "")
    output_rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert Counter(row[:2] for row in output_rows) <= Counter(rows)
    assert {row["doc_id"] for row in output_rows} >= set(range(5, 30))
    assert_extras_unchanged(output_rows)
