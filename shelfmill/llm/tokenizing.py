"""Tokenization with a `tokenizers` file, using a cache so that each distinct word is tokenized only once."""

import json
import os
import re
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)
from shelfmill.runtime import broadcast_object

# Encode this much text per batch to amortize the cost of scanning the word cache.
SLICE_BYTES = 2**22
_MAX_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 64


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in the folder set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast an `Encoder` so that only the driver needs the tokenizer file.

    Python workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        return broadcast_object(spark, Encoder(file.read(), end_id))


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, untruncated and followed by `end_id`.

    A byte-level BPE tokenizer never merges across word boundaries, so texts are split into words and their ids
    are kept in a cache with a byte size limit. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._cuts_into_words = _never_merges_words(json.loads(tokenizer_json))
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, along with the per-text offsets."""
        ids, offsets = (
            self._by_words(texts) if self._cuts_into_words else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = [np.array(encode(text).ids, self.dtype) for text in texts.to_pylist()]
        return np.concatenate([np.zeros(0, self.dtype), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_split_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[word_indices]
        return (
            self._ids[concat_ranges(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any words that are missing."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        word_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        ids, offsets = self._in_bundles(distinct_words.take(misses))
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        self._bounds = np.append(self._bounds, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        return cache_indices

    def _in_bundles(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in batches. Return the ids and the per-word offsets, recovered from token byte lengths."""
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            [strings[start : start + _WORDS_PER_CALL]]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode(batch)[0].ids for batch in batches), self.dtype
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), get_bytes_and_offsets(words)[1]
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.binary()),
            np.zeros(0, self.dtype),
            np.zeros(1, np.int64),
        )


def _never_merges_words(config: dict) -> bool:
    """Return whether the tokenizer splits on the standard byte-level regex and maps every byte to one character."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch(r"[\w<|>/\[\]-]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", [])
        )
    )


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus byte offsets at which the byte-level regex is guaranteed to split."""
    is_split = np.zeros(len(data) + 1, bool)
    previous = data[2:-1]
    current = data[3:]
    is_letter = (data | 0x20) - ord("a") < 26
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    follows_non_space = (
        (previous > ord(" ")) & (data[1:-2] != 0xC2) & (data[:-3] - 0xE1 > 2)
    )
    is_line_end = follows_non_space & (current == ord("\n"))
    is_split[3:-1] = is_line_end | (follows_non_space & (current == ord(" ")))
    is_split[3:-1] |= is_letter[2:-1] & ((current == ord(".")) | (current == ord(",")))
    is_split[4:-1] |= is_line_end[:-1] & is_letter[4:]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
