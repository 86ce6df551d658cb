"""Per-document word shingle sets, sorted in a corpus-wide order with rare shingles first.

A shingle is represented by a 56-bit hash. A token is that hash prefixed with a high byte that increases with the
shingle's document frequency, so sorting tokens gives the global order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.llm.arrays import (
    PACKED_SCHEMA,
    lengths_to_offsets,
    slice_batches_by_bytes,
    pack_by_address,
    unpack_columns,
    splitmix64,
    concat_ranges,
    find_run_offsets,
)
from shelfmill.llm.corpus import Corpus
from shelfmill.llm.files import Inboxes
from shelfmill.llm.words import Words
from shelfmill.operators.joins import Lookup
from shelfmill.runtime import materialize_measured, get_shuffle_partitions, stage

_HASH_BITS = 56
_SHINGLES_PER_BUCKET = 1_500_000
# Sample one in this many occurrences to detect hot shingles. The sample affects only performance, not correctness.
_SAMPLING = 1024
_HOT_SAMPLES = 32
_MAX_HOT_SHINGLES = 1_000_000


@dataclass(frozen=True)
class ShingleSets:
    """The deduplicated shingle sets of a corpus, prepared for a similarity join.

    `members` has doc_id, n_shingles and set_id for every document; set_id is the smallest doc_id with the same
    non-empty set. `sets` has set_id, size and the sorted tokens that also occur in another set. It excludes
    sets that share too few shingles with the rest of the corpus to reach the similarity threshold.
    """

    members: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, corpus: Corpus, width: int, threshold: Fraction) -> "ShingleSets":
        spark = corpus.rows.sparkSession
        texts = corpus.texts().withColumn("address", F.spark_partition_id())
        summaries_df, metrics = materialize_measured(
            texts.mapInArrow(
                partial(_summarise_shingle_sets, width),
                "doc_id long, address int, n_shingles long, digest binary, sampled array<long>",
            ),
            n_shingles=F.sum("n_shingles"),
        )
        duplicate_sets = Lookup.of(
            summaries_df.where(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("n_docs"))
            .where(F.col("n_docs") > 1)
            .drop("n_docs")
        )
        members_df = duplicate_sets.join(summaries_df.drop("sampled"), ["digest"])
        copies = Inboxes.deliver(
            members_df.where(F.col("doc_id") != F.col("set_id")).select(
                "address", "doc_id"
            )
        )

        hot = spark.sparkContext.broadcast(_find_hot_shingles(summaries_df))
        n_buckets = max(
            get_shuffle_partitions(spark),
            math.ceil((metrics["n_shingles"] or 0) / _SHINGLES_PER_BUCKET),
        )
        sets_df = (
            texts.mapInArrow(
                partial(_bucket_shingles, width, copies, hot, n_buckets), PACKED_SCHEMA
            )
            .groupBy("address")
            .applyInArrow(
                lambda postings: _rank(postings, hot.value, n_buckets), PACKED_SCHEMA
            )
            .groupBy("address")
            .applyInArrow(
                lambda tokens: _assemble_sets(tokens, threshold),
                "set_id long, size long, tokens array<long>",
            )
        )
        return cls(
            members_df.select(
                "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id")
            ),
            stage(sets_df),
        )


def compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as one flat array, along with the per-text offsets."""
    words = Words.of(texts, lower=True)
    # Zero-pad each text so that one with fewer than `width` words still produces a single shingle.
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded_hashes = np.zeros(words.bounds[-1] + width * (len(texts) + 1), np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
    rolling_hashes = padded_hashes[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded_hashes[shift : shift - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = (
        splitmix64(rolling_hashes[concat_ranges(starts, counts)]) >> (64 - _HASH_BITS)
    ).view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _summarise_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches):
        shingles, offsets = compute_shingles(batch["text"], width)
        sizes = np.diff(offsets)
        sample_indices = np.flatnonzero(
            splitmix64(shingles ^ np.repeat(batch["doc_id"].to_numpy(), sizes))
            % _SAMPLING
            == 0
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "address": batch["address"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(doc_shingles.tobytes())
                    for doc_shingles in np.split(shingles, offsets[1:-1])
                ],
                "sampled": pa.ListArray.from_arrays(
                    np.searchsorted(sample_indices, offsets), shingles[sample_indices]
                ),
            }
        )


def _find_hot_shingles(summaries_df: DataFrame) -> pd.Index:
    """Find hot keys: shingles so frequent that counting them would overload one task. They sort last."""
    counts_df = (
        summaries_df.select(F.explode("sampled").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_df = (
        counts_df.where(F.col("count") >= _HOT_SAMPLES)
        .orderBy(F.desc("count"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
    )
    return pd.Index(hot_df.toArrow()["shingle"].to_numpy())


def _bucket_shingles(
    width: int,
    copies: Inboxes,
    hot: Broadcast,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each distinct set's shingles for counting. Hot shingles use set_id as the key to avoid skew."""
    get_duplicate_ids = cache(
        lambda partition_id: copies.read(partition_id)["doc_id"].to_numpy()
    )
    for batch in slice_batches_by_bytes(batches, 2**22):
        batch = batch.filter(
            np.isin(
                batch["doc_id"],
                get_duplicate_ids(batch["address"][0].as_py()),
                invert=True,
            )
        )
        shingles, offsets = compute_shingles(batch["text"], width)
        # Encode each set's size alongside its shingles as the only negative value.
        sizes = np.diff(offsets)
        values = np.insert(shingles, offsets[:-1], ~sizes)
        set_ids = np.repeat(batch["doc_id"].to_numpy(), sizes + 1)
        partition_keys = np.where(
            (values < 0) | (hot.value.get_indexer(values) >= 0), set_ids, values
        )
        yield pack_by_address(splitmix64(partition_keys) % n_buckets, set_ids, values)


def _rank(postings: pa.Table, hot: pd.Index, n_buckets: int) -> pa.Table:
    """Convert shingles that occur in multiple sets to tokens, and repartition them by set_id."""
    set_ids, values = unpack_columns(postings)
    codes, uniques = pd.factorize(values)
    counts = np.where(hot.get_indexer(uniques) >= 0, np.inf, np.bincount(codes))
    keep_mask = ((counts > 1) | (uniques < 0))[codes]
    set_ids = set_ids[keep_mask]
    values = values[keep_mask]
    counts = counts[codes[keep_mask]]
    log_frequency = np.minimum(8 * np.log2(counts), 127).astype(np.int64)
    tokens = np.where(values < 0, values, log_frequency << _HASH_BITS | values)
    return pa.table(pack_by_address(splitmix64(set_ids) % n_buckets, set_ids, tokens))


def _assemble_sets(packed_tokens: pa.Table, threshold: Fraction) -> pa.Table:
    set_ids, values = unpack_columns(packed_tokens)
    order = np.lexsort((values, set_ids))
    set_ids, values = set_ids[order], values[order]
    offsets = find_run_offsets(set_ids)
    starts = offsets[:-1]
    n_shared = np.diff(offsets) - 1
    sizes = ~values[offsets[:-1]]
    is_candidate = (n_shared > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    starts = starts[is_candidate]
    n_shared = n_shared[is_candidate]
    tokens = pa.ListArray.from_arrays(
        lengths_to_offsets(n_shared), values[concat_ranges(starts + 1, n_shared)]
    )
    return pa.table(
        {"set_id": set_ids[starts], "size": sizes[is_candidate], "tokens": tokens}
    )
