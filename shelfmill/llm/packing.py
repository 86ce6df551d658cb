"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed token counts are reduced to a few dimensions by random projection. Documents are range-sorted by
the Hilbert key of the projected point, concatenated in that order, and split at sequence boundaries.

Only keys and lengths are sorted. Each document's offset in the token stream is then sent back to the partition holding
its token ids, so the ids are shuffled only once, and only if they are assembled into sequences.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_batches_by_bytes,
    splitmix64,
    lengths_to_segment_ids,
    concat_ranges,
    get_bytes_and_offsets,
    find_run_offsets,
)
from shelfmill.llm.corpus import Corpus
from shelfmill.llm.files import Inboxes
from shelfmill.llm.tokenizing import SLICE_BYTES, broadcast_encoder
from shelfmill.operators.ordering import SortedRows, sum_before
from shelfmill.runtime import stage

_FEATURE_BITS = 16
_KEY_BITS = 60
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    corpus: Corpus,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    The output columns are doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    Each document is tokenized in full and terminated with `end_id`, for a total of `doc_tokens` ids. A piece holds
    `length` of those ids beginning at `start`, as little-endian uint32, and sits at `offset` in its sequence. Sequences
    are numbered from 0, and all but the last are full. The result doesn't depend on how the input is partitioned.

    Null or empty text is encoded as just `end_id`, and long documents span as many sequences as needed. Ties on the
    Hilbert key are broken by doc_id. An empty corpus returns no rows. See `Corpus` for the handling of null ids,
    duplicate rows and extra columns.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequence_length must be at least 1, and dimensions from 2 to {_KEY_BITS}"
        )
    encoder = broadcast_encoder(corpus.rows.sparkSession, tokenizer_file, end_id)
    encoded = stage(
        corpus.texts()
        .mapInArrow(
            partial(_encode_documents, encoder, dimensions),
            "doc_id long, key long, doc_tokens long, ids binary",
        )
        .withColumn("address", F.spark_partition_id())
    )
    sorted_docs = SortedRows.of(encoded.drop("ids"), ["key", "doc_id"]).with_running(
        [], place=sum_before("doc_tokens")
    )
    doc_offsets = Inboxes.deliver(sorted_docs.rows.select("address", "doc_id", "place"))
    return encoded.drop("key").mapInArrow(
        partial(_split_into_pieces, doc_offsets, encoder.value.dtype, sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, the doc_ids and offsets of its pieces, and ids.

    The ids are padded with `pad_id` to `sequence_length`, unless the token count is already a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_bytes,
            (4 * padded_length).cast("int"),
            F.lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each column of `cells`, whose rows are coordinates of `bits` bits.

    Follows Skilling (2004): at each level the lower bits are inverted or swapped with those of the first axis, after
    which the interleaved bits form the Gray code of the index.
    """
    axes = cells.astype(np.int64)
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit = (axis >> level) & 1
            keys = keys << 1 | (keys & 1) ^ bit
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - bit)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * bit
    return keys


def _encode_documents(
    encoder: Broadcast, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bits = _KEY_BITS // dimensions
    random_values = splitmix64(np.arange(1, 1 + (dimensions << _FEATURE_BITS))).reshape(
        dimensions, -1
    )
    projection_matrix = (random_values / 2**64 - 0.5) * np.sqrt(12)
    for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
        token_ids, offsets = encoder.value.encode(batch["text"])
        # Projections of a unit vector are roughly standard normal. This approximate CDF makes them uniform on [0, 1].
        points = 0.5 + 0.5 * np.tanh(
            0.85 * _project_documents(token_ids, np.diff(offsets), projection_matrix)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": hilbert_keys(np.minimum(points * 2**bits, 2**bits - 1), bits),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(token_ids, offsets),
            }
        )


def _project_documents(
    token_ids: np.ndarray, lengths: np.ndarray, projection_matrix: np.ndarray
) -> np.ndarray:
    """Project each document's feature vector (the square roots of its hashed tokens' relative frequencies)."""
    key_dtype = np.min_scalar_type(len(lengths) << _FEATURE_BITS)
    features = (token_ids.astype(np.uint32) * 0x9E3779B1) >> (32 - _FEATURE_BITS)
    doc_feature_keys = np.sort(
        np.repeat(np.arange(len(lengths), dtype=key_dtype) << _FEATURE_BITS, lengths)
        | features
    )
    run_offsets = find_run_offsets(doc_feature_keys)
    doc_feature_keys = doc_feature_keys[run_offsets[:-1]].astype(np.int64)
    weights = np.sqrt(np.diff(run_offsets))
    doc_starts, features = find_run_offsets(doc_feature_keys >> _FEATURE_BITS)[
        :-1
    ], doc_feature_keys & (2**_FEATURE_BITS - 1)
    return np.array(
        [
            np.add.reduceat(weights * direction[features], doc_starts)
            for direction in projection_matrix
        ]
    ) / np.sqrt(lengths)


def _split_into_pieces(
    places: Inboxes,
    dtype: np.dtype,
    sequence_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lookup_offsets = places.finder("doc_id")
    for batch in slice_batches_by_bytes(batches, column="ids"):
        doc_ids = batch["doc_id"].to_numpy()
        doc_tokens = batch["doc_tokens"].to_numpy()
        doc_starts = lookup_offsets(batch["address"], doc_ids)["place"].to_numpy()
        doc_ends = doc_starts + doc_tokens
        n_pieces = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        doc_idx = lengths_to_segment_ids(n_pieces)
        sequence_ids = concat_ranges(doc_starts // sequence_length, n_pieces)
        piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
        lengths = (
            np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_idx],
                "start": piece_starts - doc_starts[doc_idx],
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "ids": to_binary_array(
                    get_bytes_and_offsets(batch["ids"])[0].view(dtype).astype("<u4"),
                    lengths_to_offsets(lengths),
                ),
            }
        )
