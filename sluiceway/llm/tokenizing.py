"""Batch tokenization using a tokenizer file from the ``tokenizers`` library.

A byte-level BPE tokenizer never merges across the start of a whitespace run, or between a letter
and a following comma or period. Texts are split at those boundaries, and each distinct chunk is
tokenized once and cached, which is many times faster than tokenizing every text. All other
tokenizer types fall back to encoding whole texts.
"""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CACHE_BYTES = 32 * 1024 * 1024

_STRINGS_PER_CALL = 64
_CHUNKS_PER_STRING = 64
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class BatchTokenizer:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Broadcast an instance so that each worker reuses its own chunk cache across tasks.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(self._tokenizer.to_str())
        self._can_cut = _is_plain_byte_level(settings)
        self._token_bytes = _token_bytes(settings) if self._can_cut else None
        self._cache = [self._encode(pa.array([], pa.string()))]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string())
        if not self._can_cut:
            return self._encode(texts)["ids"]
        chunks, chunk_offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        ids = self._encode_cached(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(chunk_offsets), ids.values)

    def _encode_cached(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks through an LRU cache, evicting the oldest batches when it is full."""
        hits = self._take_from_cache(chunks)
        misses = chunks.filter(pc.invert(pc.is_in(chunks, hits["string"])))
        is_word = pc.match_substring_regex(misses, r"^ \pL+$")
        words = misses.filter(is_word)
        non_words = misses.filter(pc.invert(is_word))
        encoded = pa.concat_batches(
            [hits, self._encode_words(words), self._encode(non_words)]
        )
        self._cache = [batch for batch in self._cache if len(batch)] + [encoded]
        while (
            len(self._cache) > 1
            and sum(batch.nbytes for batch in self._cache) > CACHE_BYTES
        ):
            del self._cache[0]
        return encoded["ids"].take(pc.index_in(chunks, encoded["string"]))

    def _take_from_cache(self, chunks: pa.Array) -> pa.RecordBatch:
        """Remove and return the cache entries for ``chunks``, copying only one batch at a time."""
        cache_keys = pa.chunked_array([batch["string"] for batch in self._cache])
        hit_mask = pc.is_in(cache_keys, chunks).to_numpy()
        hits = []
        del cache_keys
        for i, batch in enumerate(self._cache):
            is_hit, hit_mask = np.split(hit_mask, [len(batch)])
            hits.append(batch.filter(is_hit))
            self._cache[i] = batch.filter(~is_hit)
        return pa.concat_batches(hits)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Concatenate words for faster tokenization, then split the ids by word byte length."""
        word_groups = pa.ListArray.from_arrays(
            [*range(0, len(words), _CHUNKS_PER_STRING), len(words)], words
        )
        ids = self._encode(pc.binary_join(word_groups, ""))["ids"].values
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        word_ends = np.searchsorted(
            token_ends, np.cumsum(pc.binary_length(words)), "right"
        )
        ids_per_word = pa.ListArray.from_arrays(np.append(0, word_ends), ids)
        return pa.record_batch({"string": words, "ids": ids_per_word})

    def _encode(self, strings: pa.Array) -> pa.RecordBatch:
        encoded_batches = (
            self._tokenizer.encode_batch_fast(
                strings[start : start + _STRINGS_PER_CALL].to_pylist(),
                add_special_tokens=False,
            )
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        ids = [encoding.ids for encoding in chain.from_iterable(encoded_batches)]
        return pa.record_batch(
            {"string": strings, "ids": pa.array(ids, pa.list_(pa.uint32()))}
        )


def _is_plain_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and settings["model"]["type"] == "BPE"
        and not any(map(settings["model"].get, _UNSUPPORTED_MODEL_OPTIONS))
        and settings["model"]["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s,.]", token["content"])
            for token in settings["added_tokens"]
        )
    )


def _token_bytes(settings: dict) -> np.ndarray:
    """Return token byte lengths, indexed by id. Each vocabulary character represents one byte."""
    sizes = {
        token_id: len(token) for token, token_id in settings["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode())
        for token in settings["added_tokens"]
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _split_into_chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return zero-copy chunks of all texts and the list offsets that group them by text."""
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    spaces = spaces[spaces >= 2]
    prev_bytes = data[spaces - 1]
    follows_non_space = np.where(
        prev_bytes < 0x80,
        prev_bytes > ord(" "),
        ~np.isin(data[spaces - 2], _UNICODE_SPACE_BYTES),
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[follows_non_space]] = is_boundary[
        text_offsets - text_offsets[0]
    ] = True
    punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_boundary[
        punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))]
    ] = True
    boundaries = (np.flatnonzero(is_boundary) + text_offsets[0]).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return chunks, np.searchsorted(boundaries, text_offsets)
