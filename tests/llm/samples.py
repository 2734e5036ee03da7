"""Small synthetic corpora and shared test helpers."""

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONFLICTING_COLUMNS = (
    "row hash content count words known hashes fingerprint row_key stays ids kept keep_id "
    "group_size quality n_words score secrets toxic length tokens start file _key _salt a.b"
).split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int = 120, syllables=_SYLLABLES) -> str:
    """Generate sentences of random synthetic words, two sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return regular rows plus nulls, blanks, very long texts and duplicate texts, rows and IDs."""
    return [
        *[(doc_id, generate_text(doc_id)) for doc_id in range(30)],
        (30, None),
        (31, ""),
        (32, " \t\n\x0b\x0c\r "),
        (33, "one"),
        (34, "Two  WORDS\n"),
        (
            35,
            "Ünïcödé İstanbul ΣΊΣΥΦΟΣ é 漢字かな 😀👍🏽 a b  c\u0085 \x1c\x00 it's 1½ \n\n  x",
        ),
        (36, "12345 !!! ???"),
        (37, generate_text(1)),
        (38, generate_text(1).upper()),
        (39, "É"),
        (40, "é"),
        (2, generate_text(2)),
        (3, generate_text(103)),
        (None, generate_text(4)),
        (None, generate_text(104)),
        (None, None),
        (-(2**63), generate_text(105)),
        (2**63 - 1, generate_text(106, 60_000)),
        (41, "z" * 100_000),
    ]


def table(spark: SparkSession, rows: list[tuple], clashing: bool = False) -> DataFrame:
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return docs.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS if clashing]
    )


def lowered(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_extras_unchanged(rows: list, *output_columns: str) -> None:
    """Assert that conflicting columns pass through unchanged, except for ``output_columns``."""
    assert len(set(rows[0].__fields__)) == len(rows[0])
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )
