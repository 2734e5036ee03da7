import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sluiceway.llm import packing, queries, tokenizing
from sluiceway.llm.corpus import read_corpus_table, resolve_tokenizer_path
from tests.llm.samples import collect_multiset


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def reference_segments(rows, tokenizer_path, eos_token_id, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            tokens = np.array(ids[start : start + length], "<u4").tobytes()
            yield doc_id, start, length, len(ids), tokens
            start += length


@pytest.mark.parametrize("max_length", [64, 1024])
def test_segments_match_reference(docs, rows, tokenizer_path, tmp_path, max_length):
    packed = packing.pack_documents(
        docs, tokenizer_path, 50256, max_length, str(tmp_path / "out")
    )
    segments = sorted(packed.collect(), key=lambda row: row["sequence_id"])
    assert Counter(row[:5] for row in segments) == Counter(
        reference_segments(rows, tokenizer_path, 50256, max_length)
    )
    lengths = [row["length"] for row in segments]
    assert [(row["sequence_id"], row["offset"]) for row in segments] == [
        (sequence_id, 0) for sequence_id in range(len(segments))
    ]
    assert lengths == sorted(lengths, reverse=True)
    assert {p.name for p in (tmp_path / "out").glob("length=*")} == {
        f"length={n}" for n in lengths
    }


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
@pytest.mark.parametrize("cache_bytes", [2000, tokenizing.CACHE_BYTES])
def test_splitting_and_caching_preserve_token_ids(monkeypatch, name, cache_bytes):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", cache_bytes)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *[" ", "\n"] * 8,
        *"aé1.,'s漢😀\x00",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    batch_tokenizer = tokenizing.BatchTokenizer(resolve_tokenizer_path(name))
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(6)
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(300)
        ]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts[3:]
        ]
        assert batch_tokenizer.encode(pa.array(texts)[3:]).to_pylist() == expected
    assert batch_tokenizer.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_empty_table(no_docs, tokenizer_path):
    assert packing.pack_documents(no_docs, tokenizer_path, 0).collect() == []


def test_max_length_must_be_power_of_two(no_docs, tokenizer_path):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(no_docs, tokenizer_path, 0, max_length=1000)


def test_report_matches_reference_on_sample_data(spark, sample_dir, tokenizer_path):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.packed_pieces(spark, sample_dir)
    assert collect_multiset(
        report, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    ) == Counter(
        (*segment[:4], zlib.crc32(segment[4]))
        for segment in reference_segments(rows, tokenizer_path, 0, 1024)
    )
