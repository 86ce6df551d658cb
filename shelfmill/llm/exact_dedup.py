"""Exact deduplication using an exchange of Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition sorts its short text fingerprints and sends each range, Golomb-coded, to the owner of that range.
2. Each owner responds with a bitmap that flags the fingerprints it received more than once.
3. Each partition reads its bitmaps. A text with an unflagged fingerprint is unique and is never shuffled.
4. The remaining texts are duplicate candidates, which are shuffled and compared byte by byte.

A partition sends each fingerprint at most twice and each candidate text once per batch, regardless of how many
duplicates it contains.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.llm.arrays import slice_batches_by_bytes, find_run_offsets
from shelfmill.llm.corpus import Corpus
from shelfmill.llm.files import Inboxes
from shelfmill.llm.golomb import decode, encode
from shelfmill.operators.joins import salted_join
from shelfmill.runtime import get_shuffle_partitions, stage

_FINGERPRINTS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class _FingerprintSpace:
    """The fingerprint range [0, `n_owners * span`), split into `span` consecutive values per owner."""

    n_owners: int
    span: int

    def of(self, hashes: pa.Array) -> np.ndarray:
        return hashes.to_numpy() % (self.n_owners * self.span)


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    # Single spaces need no replacement, and skipping them saves most of the runtime.
    return F.regexp_replace(text, r"[ \x09-\x0D](?:[ \x09-\x0D]+|(?<! ))", " ")


def find_exact_duplicates(
    corpus: Corpus, false_suspect_rate: float = 0.001
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every document.

    Texts are duplicates if they are identical after `normalise_whitespace`; `text_sha256` is the digest of the
    normalised text. The smallest doc_id in each group is kept. Null and empty texts are treated as equal, texts are
    never truncated, and an empty corpus returns no rows. See `Corpus` for null ids, duplicate rows and other columns.

    `false_suspect_rate` is the false positive rate: the fraction of unique texts that are shuffled unnecessarily.
    It determines the fingerprint length and never affects the result.
    """
    screened_df = stage(screen(corpus, false_suspect_rate))
    candidates_df = screened_df.where(F.col("text").isNotNull())
    groups_df = candidates_df.groupBy("text_sha256", "text").agg(
        F.min(F.array_min("doc_ids")).alias("keep_id"),
        F.sum(F.size("doc_ids")).alias("group_size"),
    )
    unique_df = screened_df.where(F.col("text").isNull()).withColumns(
        {"keep_id": F.col("doc_ids")[0], "group_size": F.lit(1).cast("long")}
    )
    result_df = salted_join(
        candidates_df, groups_df.hint("merge"), ["text_sha256", "text"], "inner"
    ).unionByName(unique_df)
    return result_df.withColumn("doc_id", F.explode("doc_ids")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(corpus: Corpus) -> DataFrame:
    """Deduplicate the corpus, returning the rows that `find_exact_duplicates` keeps, unchanged."""
    return corpus.without(find_exact_duplicates(corpus).where(~F.col("kept")))


def screen(corpus: Corpus, false_suspect_rate: float) -> DataFrame:
    """Run the fingerprint exchange. Return text_sha256, doc_ids and, for candidates only, the normalised text."""
    if not 0 < false_suspect_rate <= 1:
        raise ValueError("false_suspect_rate must be above 0 and at most 1")
    spark = corpus.rows.sparkSession
    n_owners = max(
        get_shuffle_partitions(spark),
        math.ceil(corpus.n_docs / _FINGERPRINTS_PER_PARTITION),
    )
    fingerprints = _FingerprintSpace(
        n_owners, int(min(corpus.n_docs / false_suspect_rate, 2**62)) // n_owners + 1
    )
    texts_df = (
        corpus.texts()
        .withColumn("text", normalise_whitespace("text"))
        .withColumns({"hash": F.xxhash64("text"), "address": F.spark_partition_id()})
    )
    messages_df = texts_df.select("address", "hash").mapInArrow(
        partial(_encode_fingerprints, fingerprints),
        "address long, owner long, code binary",
    )
    sent = Inboxes.deliver(messages_df, grouped=True)
    bitmaps_df = (
        sent.rows(spark)
        .groupBy("owner")
        .applyInArrow(_answer, "address long, owner long, bitmap binary")
    )
    return texts_df.withColumn("text_sha256", F.sha2("text", 256)).mapInArrow(
        partial(
            _select_duplicate_candidates,
            fingerprints,
            sent,
            Inboxes.deliver(bitmaps_df),
        ),
        "text_sha256 string, text string, doc_ids array<long>",
    )


def _encode_fingerprints(
    fingerprints: _FingerprintSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    distinct, counts = np.unique(
        np.concatenate([fingerprints.of(b["hash"]) for b in batches]),
        return_counts=True,
    )
    owners, values = np.divmod(
        np.repeat(distinct, np.minimum(counts, 2)), fingerprints.span
    )
    owner_offsets = find_run_offsets(owners)[:-1]
    yield pa.record_batch(
        {
            "address": [batches[0]["address"][0].as_py()] * len(owner_offsets),
            "owner": owners[owner_offsets],
            "code": [
                encode(owner_values)
                for owner_values in np.split(values, owner_offsets[1:])
            ],
        }
    )


def _answer(messages: pa.Table) -> pa.Table:
    decoded = [decode(encoded) for encoded in messages["code"].to_pylist()]
    is_duplicate = pd.Index(np.concatenate(decoded)).duplicated(keep=False)
    flags = np.split(is_duplicate, np.cumsum([len(values) for values in decoded])[:-1])
    return messages.drop_columns("code").append_column(
        "bitmap", [[np.packbits(bits).tobytes() for bits in flags]]
    )


def _select_duplicate_candidates(
    fingerprints: _FingerprintSpace,
    sent: Inboxes,
    answers: Inboxes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Tracking unique fingerprints rather than duplicates keeps the result exact if the input is partitioned
    # differently on recomputation: a text whose fingerprint this partition never sent is treated as a candidate.
    @cache
    def load_unique_fingerprints(partition_id: int) -> pd.Index:
        bitmaps = {
            row["owner"]: row["bitmap"]
            for row in answers.read(partition_id).to_pylist()
        }
        unique_chunks = [np.zeros(0, np.int64)]
        for message in sent.read(partition_id).to_pylist():
            values = decode(message["code"]) + message["owner"] * fingerprints.span
            flags = np.unpackbits(
                np.frombuffer(bitmaps[message["owner"]], np.uint8), count=len(values)
            )
            unique_chunks.append(values[flags == 0])
        return pd.Index(np.concatenate(unique_chunks))

    for batch in slice_batches_by_bytes(batches, 2**23):
        is_unique = (
            load_unique_fingerprints(batch["address"][0].as_py()).get_indexer(
                fingerprints.of(batch["hash"])
            )
            >= 0
        )
        candidate_texts = batch["text"].take(
            pa.array(np.arange(batch.num_rows), mask=is_unique)
        )
        table = pa.table(
            batch.drop_columns("text").append_column("text", candidate_texts)
        )
        grouped = table.group_by(
            ["hash", "text_sha256", "text"], use_threads=False
        ).aggregate([("doc_id", "list")])
        yield from grouped.drop_columns("hash").rename_columns(
            {"doc_id_list": "doc_ids"}
        ).to_batches()
