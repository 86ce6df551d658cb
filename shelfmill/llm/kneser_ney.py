"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with sharded counts.

Each n-gram is packed into one integer, 16 bits per token. Its shard id has one digit per context token. A shard
therefore holds complete contexts and can normalise them independently, and all its n-grams back off to a single shard
of the next lower order, found by dropping the oldest token's digit. Digits get wider as the training corpus grows,
which keeps shards small.

To score texts, their n-grams and rare words (see `lexicon`) are shuffled to the shards, joined with the counts, and
returned as per-document sums of log probabilities. Adaptive query execution splits skewed shards across tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.llm.arrays import (
    PACKED_SCHEMA,
    to_packed_batch,
    lengths_to_offsets,
    group_by_address,
    slice_batches_by_bytes,
    pack_by_address,
    unpack_columns,
    pack,
    concat_ranges,
    find_run_offsets,
    unpack,
)
from shelfmill.llm.files import Inboxes
from shelfmill.llm.lexicon import (
    BEGIN,
    END,
    MAX_TOKEN_WORDS,
    SLICE_BYTES,
    Lexicon,
    TokenizedTexts,
)

_TOKEN_BITS = 16
_WORDS_PER_SHARD = 1_000_000
# Fallback discounts for counts of 1, 2 and 3+, used when the training corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model, with `counts` and `discounts` keyed by order.

    All orders below the highest use continuation counts (the number of distinct preceding tokens).
    """

    lexicon: Lexicon
    order: int
    digit_bits: int
    counts: dict[int, Inboxes]
    discounts: dict[int, tuple[float, ...]]

    @classmethod
    def train(
        cls, texts: DataFrame, order: int = 3, token_words: int = MAX_TOKEN_WORDS
    ) -> "NgramModel":
        """Train a model on the non-null text column of `texts`, without pruning any words or n-grams.

        Words are split on whitespace and not normalised. See `Lexicon.count` for `token_words`.
        """
        if not 1 <= order <= 64 // _TOKEN_BITS:
            raise ValueError(f"order must be from 1 to {64 // _TOKEN_BITS}")
        spark = texts.sparkSession
        texts = texts.select("text")
        lexicon = Lexicon.count(texts, token_words)
        n_shards = lexicon.n_words // _WORDS_PER_SHARD
        digit_bits = min(-(-n_shards.bit_length() // max(order - 1, 1)), _TOKEN_BITS)

        counts, discounts = {}, {}
        partial_counts = texts.mapInArrow(
            partial(_count_ngrams, lexicon, order, digit_bits), PACKED_SCHEMA
        )
        for n in range(order, 0, -1):
            merged = partial_counts.groupBy("address").applyInArrow(
                _merge_partial_counts, f"{PACKED_SCHEMA}, rare array<long>"
            )
            counts[n] = Inboxes.deliver(merged, grouped=True)
            shards = counts[n].rows(spark)
            discounts[n] = _estimate_discounts(
                shards.agg(*(F.sum(F.col("rare")[i]) for i in range(4))).first()
            )
            partial_counts = shards.select("pack").mapInArrow(
                partial(_count_suffixes, n - 1, digit_bits), PACKED_SCHEMA
            )
        return cls(lexicon, order, digit_bits, counts, discounts)

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """Return doc_id, n_words, perplexity and token_perplexity for each document in `texts` (doc_id, text).

        `perplexity` is computed over words. `token_perplexity` is computed over their tokens, so it doesn't
        distinguish between rare words of the same shape. Both include the end-of-text token.
        """
        partial_scores = (
            texts.select("doc_id", "text", F.spark_partition_id().alias("sender"))
            .mapInArrow(self._ask, PACKED_SCHEMA)
            .hint("rebalance", "address")
            .sortWithinPartitions("address")
            .mapInArrow(self._answer, PACKED_SCHEMA)
            .groupBy("address")
            .applyInArrow(
                _sum_document_scores,
                "doc_id long, n_tokens long, of_words double, of_tokens double",
            )
        )
        return partial_scores.groupBy("doc_id").agg(
            (F.sum("n_tokens") - 1).alias("n_words"),
            F.exp(-F.sum("of_words") / F.sum("n_tokens")).alias("perplexity"),
            F.exp(-F.sum("of_tokens") / F.sum("n_tokens")).alias("token_perplexity"),
        )

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield lookup requests, using non-negative addresses for n-grams and negative addresses for words."""
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            source_partition, doc_ids = (
                batch["sender"][0].as_py(),
                batch["doc_id"].to_numpy(),
            )
            tokenized = self.lexicon.read(batch["text"])
            yield to_packed_batch(
                dict(self._word_requests(source_partition, doc_ids, tokenized))
            )
            ngrams, ngram_doc_ids = _ngrams(tokenized, self.order), np.repeat(
                doc_ids, tokenized.n_words + 1
            )
            shard_groups = group_by_address(
                _assign_shards(ngrams, self.order, self.digit_bits)
            )
            yield to_packed_batch(
                {
                    shard: _encode_request(
                        source_partition,
                        ngram_doc_ids[idx],
                        *_encode_ngrams(ngrams[idx], self.order),
                    )
                    for shard, idx in shard_groups
                }
            )

    def _word_requests(
        self, source_partition: int, doc_ids: np.ndarray, tokenized: TokenizedTexts
    ) -> Iterator[tuple[int, bytes]]:
        """Yield (address, request) pairs for rare words.

        Broadcast words are scored locally, and their sums are routed through an address outside the shard range.
        """
        lexicon = self.lexicon
        word_doc_ids = np.repeat(doc_ids, tokenized.n_words)
        rare_idx = np.flatnonzero(tokenized.is_rare)
        broadcast_idx = rare_idx[tokenized.places[rare_idx] >= 0]
        sharded_idx = rare_idx[tokenized.places[rare_idx] < 0]
        shards, fingerprints = lexicon.locate(tokenized.words[sharded_idx])
        for shard, idx in group_by_address(shards):
            yield ~shard, _encode_request(
                source_partition, word_doc_ids[sharded_idx[idx]], fingerprints[idx]
            )
        if len(broadcast_idx):
            log_probs = lexicon.log_probabilities(
                tokenized.words[broadcast_idx],
                lexicon.common.value.to_numpy()[tokenized.places[broadcast_idx]],
            )
            doc_starts = find_run_offsets(word_doc_ids[broadcast_idx])[:-1]
            yield ~(lexicon.n_shards + source_partition), _encode_request(
                source_partition,
                word_doc_ids[broadcast_idx[doc_starts]],
                np.add.reduceat(log_probs, doc_starts),
            )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_shard = lru_cache(self.order)(
            lambda n, shard: _Shard(self.counts[n].read(shard), self.discounts[n])
        )
        load_word_counts = lru_cache(1)(self.lexicon.load)
        for batch in batches:
            for address, request in zip(batch["address"].to_pylist(), batch["pack"]):
                (source_partition,), doc_id_deltas, lengths, *payload = unpack(
                    request.as_py()
                )
                if address >= 0:
                    log_probs = self._log_probabilities(
                        _decode_ngrams(payload), address, load_shard
                    )
                elif ~address < self.lexicon.n_shards:
                    counts = (
                        load_word_counts(~address)
                        .reindex(payload[0], fill_value=0)
                        .to_numpy()
                    )
                    log_probs = self.lexicon.log_probabilities(payload[0], counts)
                else:
                    (log_probs,) = payload
                doc_log_probs = np.add.reduceat(
                    log_probs, lengths_to_offsets(lengths)[:-1]
                )
                yield to_packed_batch(
                    {
                        int(source_partition): pack(
                            doc_id_deltas,
                            lengths * (address >= 0),
                            doc_log_probs.astype(np.float32),
                        )
                    }
                )

    def _log_probabilities(
        self, ngrams: np.ndarray, shard: int, load_shard: Callable[[int, int], "_Shard"]
    ) -> np.ndarray:
        probabilities = 1 / self.lexicon.n_tokens
        for n in range(1, self.order + 1):
            order_shard = load_shard(n, shard % 2 ** (self.digit_bits * (n - 1)))
            probabilities = order_shard.interpolate(
                _ngram_suffixes(ngrams, n), probabilities
            )
        return np.log(probabilities)


class _Shard:
    """Discounted n-gram probabilities and per-context backoff weights for one shard of one order."""

    def __init__(self, packed_counts: pa.Table, discounts: tuple[float, ...]):
        ngrams, counts = unpack_columns(packed_counts) or (np.zeros(0, np.int64),) * 2
        context_offsets = find_run_offsets(ngrams >> _TOKEN_BITS)
        ngram_discounts = np.array(discounts)[np.minimum(counts, len(discounts)) - 1]
        context_totals = np.add.reduceat(counts, context_offsets[:-1])
        self._ngrams = pd.Index(ngrams)
        self._contexts = pd.Index(ngrams[context_offsets[:-1]] >> _TOKEN_BITS)
        # Append defaults for unseen n-grams and contexts, for which get_indexer returns -1.
        self._kept = np.append(
            (counts - ngram_discounts)
            / np.repeat(context_totals, np.diff(context_offsets)),
            0,
        ).astype(np.float32)
        self._left = np.append(
            np.add.reduceat(ngram_discounts, context_offsets[:-1]) / context_totals, 1
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        backoff_weights = self._left[self._contexts.get_indexer(ngrams >> _TOKEN_BITS)]
        return (
            self._kept[self._ngrams.get_indexer(ngrams)]
            + backoff_weights * lower_order_probs
        )


def _encode_request(
    source_partition: int, doc_ids: np.ndarray, *payload: np.ndarray
) -> bytes:
    """Serialize a request. `doc_ids` gives the document of each requested item and is run-length and delta encoded."""
    run_offsets = find_run_offsets(doc_ids)
    return pack(
        np.array([source_partition]),
        np.diff(doc_ids[run_offsets[:-1]], prepend=0),
        np.diff(run_offsets),
        *payload,
    )


def _ngrams(tokenized: TokenizedTexts, order: int) -> np.ndarray:
    """Return the n-gram ending at each word and at each end-of-text token."""
    tokens = tokenized.tokens
    n_words = tokenized.n_words
    text_starts = lengths_to_offsets(n_words + order)[:-1] + order - 1
    padded = np.full(len(tokens) + order * len(n_words), BEGIN, np.int64)
    padded[concat_ranges(text_starts, n_words)], padded[text_starts + n_words] = (
        tokens,
        END,
    )
    ngrams = padded.copy()
    for lag in range(1, order):
        ngrams[lag:] |= padded[:-lag] << (_TOKEN_BITS * lag)
    return ngrams[padded != BEGIN]


def _ngram_suffixes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (2 ** (_TOKEN_BITS * n - 1) - 1)


def _assign_shards(ngrams: np.ndarray, order: int, digit_bits: int) -> np.ndarray:
    shards = np.zeros_like(ngrams)
    for lag in range(1, order):
        shards |= ((ngrams >> (_TOKEN_BITS * lag)) & (2**digit_bits - 1)) << (
            digit_bits * (lag - 1)
        )
    return shards


def _encode_ngrams(ngrams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield two byte arrays per n-gram position. The 128 most frequent tokens use one byte and the rest use two."""
    for lag in range(order):
        tokens = (ngrams >> (_TOKEN_BITS * lag)).astype(np.uint16)
        yield np.where(tokens < 128, tokens, 128 + (tokens >> 8)).astype(np.uint8)
        yield tokens[tokens >= 128].astype(np.uint8)


def _decode_ngrams(encoded: list[np.ndarray]) -> np.ndarray:
    ngrams = 0
    for lag, (first_bytes, second_bytes) in enumerate(zip(encoded[::2], encoded[1::2])):
        tokens = first_bytes.astype(np.int64)
        two_byte_idx = np.flatnonzero(first_bytes >= 128)
        tokens[two_byte_idx] = (tokens[two_byte_idx] - 128) << 8 | second_bytes
        ngrams |= tokens << (_TOKEN_BITS * lag)
    return ngrams


def _count_ngrams(
    lexicon: Lexicon, order: int, digit_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
        yield _pack_counts_by_shard(
            _ngrams(lexicon.read(batch["text"]), order), order, digit_bits
        )


def _count_suffixes(
    order: int, digit_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["pack"]:
            yield _pack_counts_by_shard(
                _ngram_suffixes(unpack(shard.as_py())[0], order), order, digit_bits
            )


def _pack_counts_by_shard(
    ngrams: np.ndarray, order: int, digit_bits: int
) -> pa.RecordBatch:
    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
    return pack_by_address(
        _assign_shards(unique_ngrams, order, digit_bits), unique_ngrams, counts
    )


def _merge_partial_counts(
    partial_counts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge one shard's partial counts and compute its counts-of-counts for counts 1 to 4."""
    ngrams, counts = np.zeros((2, 0), np.int64)
    for batch in slice_batches_by_bytes(partial_counts, column="pack"):
        batch_ngrams, batch_counts = unpack_columns(batch)
        ngrams, inverse = np.unique(
            np.append(ngrams, batch_ngrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, batch_counts)).astype(np.int64)
    counts_of_counts = np.bincount(counts[counts <= 4], minlength=5)[1:]
    yield pa.record_batch(
        {
            "address": batch["address"][:1],
            "pack": [pack(ngrams, counts)],
            "rare": [counts_of_counts],
        }
    )


def _estimate_discounts(rare: tuple[int | None, ...]) -> tuple[float, ...]:
    if not all(rare):
        return _DEFAULT_DISCOUNTS
    scale = rare[0] / (rare[0] + 2 * rare[1])
    discounts = tuple(
        count - (count + 1) * scale * rare[count] / rare[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _sum_document_scores(answers: pa.Table) -> pa.Table:
    responses = [unpack(packed.as_py()) for packed in answers["pack"]]
    doc_ids, doc_idx = np.unique(
        np.concatenate([np.cumsum(doc_id_deltas) for doc_id_deltas, _, _ in responses]),
        return_inverse=True,
    )
    n_tokens, log_probs = (
        np.concatenate([response[i] for response in responses]) for i in (1, 2)
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": np.bincount(doc_idx, n_tokens).astype(np.int64),
            "of_words": np.bincount(doc_idx, log_probs),
            "of_tokens": np.bincount(doc_idx, log_probs * (n_tokens > 0)),
        }
    )
