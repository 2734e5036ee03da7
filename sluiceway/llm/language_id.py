"""Language identification by rank-order profiles (Cavnar and Trenkle 1994).

A profile lists a text's top character n-grams in descending frequency. The out-of-place distance
from a document to a language sums the rank differences of the n-grams in the document's profile.
An n-gram missing from the language's profile gets the maximum penalty, the profile size.

N-grams are one to three characters of a lowercased, space-padded word. Three code points pack into
one integer, so n-grams are counted exactly, and frequency ties are broken alphabetically.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    find_sorted,
    iter_row_slices,
    to_struct_array,
    text_udf,
)
from sluiceway.llm.corpus import text_or_empty

Profiles = Mapping[str, Sequence[str]]

PROFILE_SIZE = 400
MAX_LANGUAGES = 500
UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_SHIFTS = (2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0)
_SPACE = ord(" ")


def train_language_profiles(
    labelled_df: DataFrame, profile_size: int = PROFILE_SIZE
) -> dict[str, list[str]]:
    """Build an n-gram profile for each ``lang`` from the full ``text`` of all its rows.

    Rows with a null language or no letters contribute nothing. Duplicate rows are each counted.
    """
    counts_df = (
        labelled_df.filter(F.col("lang").isNotNull())
        .select("lang", text_or_empty().alias("text"))
        .mapInArrow(_count_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    # Spark applies the rank limit within each task, before shuffling by language.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    ranked_df = counts_df.select("lang", rank.alias("rank"), "gram").filter(
        F.col("rank") <= profile_size
    )
    profiles = defaultdict(list)
    for lang, _, ngram in sorted(
        ranked_df.limit(MAX_LANGUAGES * profile_size + 1).collect()
    ):
        profiles[lang].append(_unpack_ngram(ngram))
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return dict(profiles)


def identify_languages(
    docs: DataFrame, profiles: Profiles, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` (the nearest language) and ``score``, based only on the text.

    The score ranges from 1 for identical profiles to 0 for disjoint ones. Ties are broken by
    language name. Null texts, texts with no letters, and all texts when ``profiles`` is empty get
    "und" and 0. Duplicate rows are preserved, other columns pass through, and empty input returns
    no rows.
    """
    languages = sorted(profiles)
    packed = [
        np.array([_pack_ngram(g) for g in profiles[lang][:profile_size]], np.int64)
        for lang in languages
    ]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.int64), *packed]))
    # The default rank gives missing n-grams the maximum penalty. The last row is out-of-vocabulary.
    ranks = np.full(
        (len(vocabulary) + 1, len(languages)),
        2 * profile_size,
        np.min_scalar_type(2 * profile_size),
    )
    for column, ngrams in enumerate(packed):
        ranks[np.searchsorted(vocabulary, ngrams), column] = np.arange(len(ngrams))
    broadcast_model = docs.sparkSession.sparkContext.broadcast((vocabulary, ranks))

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        vocabulary, ranks = broadcast_model.value
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_pylist()
        for row, ngrams in enumerate(_extract_ngrams(texts)):
            if has_letter[row] and languages:
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                profile = unique_ngrams[
                    np.argsort(-counts, kind="stable")[:profile_size]
                ]
                rank_diffs = (
                    ranks[find_sorted(vocabulary, profile)]
                    - np.arange(len(profile))[:, None]
                )
                distances = np.minimum(np.abs(rank_diffs), profile_size).sum(axis=0)
                predictions[row] = languages[distances.argmin()]
                scores[row] = 1 - distances.min() / (profile_size * len(profile))
        return to_struct_array(
            {"lang_pred": pa.array(predictions, pa.string()), "score": scores}
        )

    result = text_udf(predict_batch, "lang_pred string, score double")(text_or_empty())
    return docs.withColumns(
        {"lang_pred": result["lang_pred"], "score": result["score"]}
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_slices(batches):
        ngrams_by_lang = defaultdict(list)
        for lang, ngrams in zip(
            batch["lang"].to_pylist(), _extract_ngrams(batch["text"])
        ):
            ngrams_by_lang[lang].append(ngrams)
        for lang, ngrams in ngrams_by_lang.items():
            unique_ngrams, counts = np.unique(
                np.concatenate(ngrams), return_counts=True
            )
            langs = pa.repeat(lang, len(unique_ngrams))
            yield pa.record_batch(
                {"lang": langs, "gram": unique_ngrams, "count": counts}
            )


def _extract_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's packed n-grams. Words are split on anything but Unicode letters and marks."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    translation_table = np.bincount(code_points)
    for code_point in np.flatnonzero(translation_table):
        character = chr(code_point)
        is_word_char = unicodedata.category(character)[0] in "LM"
        translation_table[code_point] = (
            ord(character.lower()[0]) if is_word_char else _SPACE
        )

    for start, end in pairwise(
        np.cumsum([0, *(len(text) + 1 for text in strings)]).tolist()
    ):
        chars = translation_table[code_points[start : end + 1]]
        in_word = chars != _SPACE
        unigrams = chars << _SHIFTS[0]
        bigrams = unigrams[:-1] | chars[1:] << _SHIFTS[1]
        trigrams = bigrams[:-1] | chars[2:]
        yield np.concatenate(
            [
                unigrams[in_word],
                bigrams[in_word[:-1] | in_word[1:]],
                trigrams[in_word[1:-1]],
            ]
        )


def _pack_ngram(ngram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(ngram, _SHIFTS))


def _unpack_ngram(packed: int) -> str:
    return "".join(
        chr(packed >> shift & (1 << _CODE_POINT_BITS) - 1) for shift in _SHIFTS
    ).rstrip("\0")
