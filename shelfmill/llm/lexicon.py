"""The open vocabulary of a language model, with counts for every word in the training corpus.

The most frequent words get their own tokens in the n-grams. Every other word is represented by its shape (the classes
of its first and last byte) and predicted from its frequency within that shape, as in a class-based model (Brown et
al., 1992). Every word therefore has a probability, and unseen words are the least likely.

Counts for a bounded number of words are broadcast. The rest are sharded, and the shard count grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.llm.arrays import (
    lengths_to_offsets,
    slice_batches_by_bytes,
    concat_ranges,
    find_run_offsets,
)
from shelfmill.llm.files import Inboxes
from shelfmill.llm.words import Words
from shelfmill.runtime import staging

# Special tokens. A word that repeats the previous word is encoded as the run length so far, which n-grams could not
# otherwise capture.
BEGIN, END = range(2)
_MAX_RUN_LENGTH = 16
FIRST_SHAPE_ID = END + _MAX_RUN_LENGTH + 1
_BYTE_CLASSES = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    range(128, 256),
    b".",
    b",",
    b"!?:;",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
FIRST_WORD_ID = FIRST_SHAPE_ID + _N_BYTE_CLASSES**2
MAX_TOKEN_WORDS = 2**15 - FIRST_WORD_ID

SLICE_BYTES = 2**22
DISCOUNT = 0.75
# A word is encoded as a 56-bit hash with its shape in the low byte. Within a shard it is keyed by its low bits (the
# fingerprint). Shard size is constant, so at any scale about one rare word in ten thousand collides with another.
_SHAPE_BITS, _FINGERPRINT_BITS = 8, 40
_WORDS_PER_SHARD = 500_000
_MAX_BROADCAST_WORDS = 2**18


class TokenizedTexts(NamedTuple):
    """Flattened word hashes for a batch of texts, each with its token and broadcast index (-1 if not broadcast)."""

    words: np.ndarray
    tokens: np.ndarray
    places: np.ndarray
    n_words: np.ndarray

    @property
    def is_rare(self) -> np.ndarray:
        """Mask of words encoded as shape tokens, which still need to be scored within their shape."""
        return (self.tokens >= FIRST_SHAPE_ID) & (self.tokens < FIRST_WORD_ID)


@dataclass(frozen=True)
class Lexicon:
    """Word counts, split into a broadcast table of frequent words and shards for the rest.

    `common` maps words to counts in descending order of count. `n_types` and `n_seen` hold the distinct and total
    counts, per shape, of words without their own token.
    """

    common: Broadcast
    n_token_words: int
    shards: Inboxes
    n_shards: int
    n_types: np.ndarray
    n_seen: np.ndarray
    n_words: int

    @classmethod
    def count(cls, texts: DataFrame, token_words: int = MAX_TOKEN_WORDS) -> "Lexicon":
        """Count all words in `texts` and assign tokens to the `token_words` most frequent that occur at least twice."""
        if not 0 <= token_words <= MAX_TOKEN_WORDS:
            raise ValueError(f"token_words must be from 0 to {MAX_TOKEN_WORDS}")
        word_counts = (
            texts.mapInArrow(_count_words, "word long, n long")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        freq_bucket = F.floor(4 * F.log2("n")).alias("band")
        shape = F.pmod("word", 2**_SHAPE_BITS).alias("shape")
        with staging(word_counts) as counts:
            histogram = counts.groupBy(freq_bucket, shape).agg(
                F.count("*").alias("n_types"), F.sum("n").alias("n")
            )
            freq_buckets, shapes, n_types, n_seen = (
                column.to_numpy() for column in histogram.toArrow().columns
            )
            cumulative_types = np.cumsum(np.bincount(freq_buckets, n_types)[::-1])
            is_common = freq_bucket >= int(
                np.sum(cumulative_types > _MAX_BROADCAST_WORDS)
            )
            common = (
                counts.where(is_common)
                .toArrow()
                .sort_by([("n", "descending"), ("word", "ascending")])
            )

            n_shards = int(n_types.sum() - len(common)) // _WORDS_PER_SHARD + 1
            address = F.pmod(F.shiftright("word", _FINGERPRINT_BITS), n_shards).alias(
                "address"
            )
            fingerprint = F.pmod("word", 2**_FINGERPRINT_BITS).alias("fingerprint")
            shards = Inboxes.deliver(
                counts.where(~is_common).select(address, fingerprint, "n")
            )

        common = pd.Series(common["n"].to_numpy(), common["word"].to_numpy())
        token_word_counts = common[common > 1].iloc[:token_words]
        shapes = np.append(
            shapes, _extract_word_shapes(token_word_counts.index.to_numpy())
        )
        return cls(
            common=texts.sparkSession.sparkContext.broadcast(common),
            n_token_words=len(token_word_counts),
            shards=shards,
            n_shards=n_shards,
            n_types=np.bincount(
                shapes,
                np.append(n_types, -np.ones(len(token_word_counts))),
                _N_BYTE_CLASSES**2,
            ),
            n_seen=np.bincount(
                shapes, np.append(n_seen, -token_word_counts), _N_BYTE_CLASSES**2
            ),
            n_words=int(n_seen.sum()),
        )

    @property
    def n_tokens(self) -> int:
        """Number of tokens the model can predict (all except BEGIN)."""
        return FIRST_WORD_ID + self.n_token_words - 1

    def read(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts by splitting on whitespace and looking up each word without normalisation."""
        words, n_words = _hash_words(texts)
        ranks = self.common.value.index.get_indexer(words)
        has_token = (ranks >= 0) & (ranks < self.n_token_words)
        tokens = np.where(
            has_token,
            FIRST_WORD_ID + ranks,
            FIRST_SHAPE_ID + _extract_word_shapes(words),
        )
        repeat_idx = np.setdiff1d(
            np.flatnonzero(words[1:] == words[:-1]) + 1, lengths_to_offsets(n_words)
        )
        run_lengths = np.diff(find_run_offsets(repeat_idx - np.arange(len(repeat_idx))))
        tokens[repeat_idx] = END + np.minimum(
            concat_ranges(1, run_lengths), _MAX_RUN_LENGTH
        )
        return TokenizedTexts(words, tokens, ranks, n_words)

    def locate(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard ids and fingerprints of non-broadcast words."""
        return (words >> _FINGERPRINT_BITS) % self.n_shards, words & (
            2**_FINGERPRINT_BITS - 1
        )

    def load(self, shard: int) -> pd.Series:
        """Load one shard's counts, indexed by fingerprint. Runs on executors."""
        return (
            self.shards.read(shard)
            .to_pandas()
            .groupby("fingerprint", sort=False)["n"]
            .sum()
        )

    def log_probabilities(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return log P(word | shape) for rare words or their fingerprints.

        All unseen words of a shape are treated as one additional word type.
        """
        n_types = self.n_types[_extract_word_shapes(words)]
        n_seen = self.n_seen[_extract_word_shapes(words)]
        pseudocounts = np.where(n_types > 0, DISCOUNT * n_types / (n_types + 1), 1)
        return np.log(
            (np.maximum(counts - DISCOUNT, 0) + pseudocounts) / np.maximum(n_seen, 1)
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, with the shape in the low byte, and the word count of each text."""
    words = Words.of(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES):
        byte_to_class[list(byte_values)] = class_id
    shapes = (
        _N_BYTE_CLASSES * byte_to_class[words.data[words.starts]]
        + byte_to_class[words.data[words.ends - 1]]
    )
    return (words.hashes() >> _SHAPE_BITS << _SHAPE_BITS | shapes).view(
        np.int64
    ), words.counts


def _extract_word_shapes(words: np.ndarray) -> np.ndarray:
    return words & (2**_SHAPE_BITS - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
        words, counts = np.unique(_hash_words(batch["text"])[0], return_counts=True)
        yield pa.record_batch({"word": words, "n": counts})
