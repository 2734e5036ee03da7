import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from sluiceway.llm import bpe, queries
from sluiceway.llm.corpus import read_corpus_table, resolve_tokenizer_path
from tests.llm.samples import assert_extras_unchanged, table

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(queries.BPE_RANKS))


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("dictionary_words", [0, 50, bpe.MAX_DICTIONARY_WORDS])
def test_encoding_matches_tiktoken_and_round_trips(docs, rows, ranks, dictionary_words):
    encoded = bpe.encode_documents(docs, ranks, dictionary_words=dictionary_words)
    actual = encoded.withColumn("decoded", bpe.decode(F.col("ids"), ranks)).collect()
    encode = make_reference_encoder(ranks)
    assert len(actual) == len(rows)
    for row in actual:
        assert row["ids"] == encode(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()
    assert_extras_unchanged(actual, "ids")


def test_ties_and_unreachable_tokens_match_tiktoken(spark):
    """Shuffled ranks produce merges that enable lower-ranked ones, and tokens no merge reaches."""
    rng = random.Random(5)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)})
    rng.shuffle(tokens)
    ranks = SINGLE_BYTES | {token: 256 + i for i, token in enumerate(tokens)}
    lengths = [*range(1, 40), bpe.MAX_FOLD_BYTES, bpe.MAX_FOLD_BYTES + 1, 5000]
    texts = ["".join(rng.choices("ab", k=n)) for n in lengths] + [
        t.decode() for t in tokens
    ]
    encode = make_reference_encoder(ranks)
    for row in bpe.encode_documents(
        table(spark, list(enumerate(texts))), ranks
    ).collect():
        assert row["ids"] == encode(row["text"])


def test_partial_utf8_character_decodes_to_raw_bytes(spark):
    decoded = spark.range(1).select(
        bpe.decode(F.array(F.lit(0xC3), F.lit(65)), SINGLE_BYTES)
    )
    assert decoded.first()[0] == b"\xc3A"


def test_empty_table(no_docs, ranks):
    assert bpe.encode_documents(no_docs, ranks).collect() == []


def test_rejects_vocabulary_with_missing_bytes(no_docs):
    with pytest.raises(ValueError, match="single byte"):
        bpe.encode_documents(no_docs, {b"a": 0})


def test_report_matches_reference_on_sample_data(spark, sample_dir, ranks):
    encode = make_reference_encoder(ranks)
    expected = set()
    for row in read_corpus_table(spark, sample_dir, "documents").collect():
        ids = encode(row["text"])
        hash_inputs = [",".join(map(str, ids)), row["text"]]
        expected.add(
            (
                row["doc_id"],
                len(ids),
                *[hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs],
            )
        )
    assert set(map(tuple, queries.byte_bpe(spark, sample_dir).collect())) == expected
