"""Language-independent word, character and line metrics for text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from sluiceway.llm.batches import (
    Words,
    hash_rows,
    split_words,
    to_struct_array,
    text_udf,
)

REPEAT_WINDOW = 8

TEXT_METRICS = {
    "n_words": "runs between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that the text has more than once",
    "n_non_letters": "code points in words that are neither letters nor marks",
    "n_letterless_words": "words without a letter",
    "n_upper_words": "words with two or more capitals and no small letter",
    "n_noisy_words": "words that end in two or more symbols or marks of emphasis",
    "n_echo_words": "words that equal one of the two before them",
    "n_top_word": "occurrences of the most frequent word",
    "n_lines": "lines with a word",
    "n_open_lines": "lines with a word that do not end as a sentence does",
}


def compute_text_metrics(text: Column) -> Column:
    """Return a struct column of :data:`TEXT_METRICS`. ``text`` must not be null."""
    return text_udf(
        _compute_batch_metrics, ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    )(text)


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    metrics = _compute_word_metrics(split_words(texts)) | _compute_line_metrics(texts)
    return to_struct_array({name: metrics[name] for name in TEXT_METRICS})


def _compute_word_metrics(words: Words) -> dict[str, np.ndarray]:
    vocabulary = words.distinct
    word_lengths = pc.utf8_length(vocabulary)
    n_non_letters = pc.count_substring_regex(vocabulary, r"[^\pL\pM]")
    per_word_metrics = {
        "word_chars": word_lengths,
        "n_symbols": pc.count_substring_regex(vocabulary, r"[#*$%&|<>]"),
        "n_non_letters": n_non_letters,
        "n_letterless_words": pc.equal(n_non_letters, word_lengths),
        "n_upper_words": pc.and_(
            pc.utf8_is_upper(vocabulary),
            pc.greater(pc.subtract(word_lengths, n_non_letters), 1),
        ),
        "n_noisy_words": pc.match_substring_regex(vocabulary, r"[!?#*$%&|<>@^~+=]{2}$"),
    }
    return {
        "n_words": words.per_text(),
        "n_repeat_words": words.per_text(_in_repeated_window(words)),
        "n_echo_words": words.per_text(_flag_echo_words(words)),
        "n_top_word": _top_word_counts(words),
        **{
            name: words.per_text(words.spread(values))
            for name, values in per_word_metrics.items()
        },
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words covered by a sliding window that occurs more than once in the same text."""
    n_windows = max(len(words.index) - REPEAT_WINDOW + 1, 0)
    shifted = [words.index[shift : shift + n_windows] for shift in range(REPEAT_WINDOW)]
    starts = np.flatnonzero(words.text[:n_windows] == words.text[REPEAT_WINDOW - 1 :])
    keys = hash_rows([words.text[:n_windows], *shifted])[starts]
    _, window_ids, occurrences = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(words.index), bool)
    covered[starts[occurrences[window_ids] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def _flag_echo_words(words: Words) -> np.ndarray:
    keys = words.text * len(words.distinct) + words.index
    is_repeat = np.zeros(len(keys), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= keys[lag:] == keys[:-lag]
    return is_repeat


def _top_word_counts(words: Words) -> np.ndarray:
    keys, counts = np.unique(
        words.text * len(words.distinct) + words.index, return_counts=True
    )
    max_counts = np.zeros(words.texts, np.int64)
    np.maximum.at(max_counts, keys // len(words.distinct), counts)
    return max_counts


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(line_lists.flatten(), r"[^\x20\x09-\x0D]")
    lines = line_lists.flatten().filter(has_word)
    text_indices = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    has_terminal_punct = pc.match_substring_regex(
        last_chars, "[.!?:\"')”»…。！？؟।]"
    ).to_numpy(zero_copy_only=False)
    distinct_line_text_indices = (
        np.unique(text_indices << 32 | lines.dictionary_encode().indices.to_numpy())
        >> 32
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_line_text_indices, minlength=len(texts)),
        "n_open_lines": np.bincount(
            text_indices[~has_terminal_punct], minlength=len(texts)
        ),
    }
