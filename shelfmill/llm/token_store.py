"""Storage for a tokenized corpus in seekable Zstandard files, with efficient random access to single documents.

Each file holds the token ids of a range of documents in ascending doc_id order. Ids are little-endian, 16-bit if the
vocabulary fits and 32-bit otherwise. The file metadata is one byte for the id width, then each document's doc_id and
token count as two 64-bit integers. The folder's manifest lists the files with their doc_id ranges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_batches_by_bytes,
    find_run_offsets,
)
from shelfmill.llm.corpus import Corpus
from shelfmill.llm.files import (
    MANIFEST,
    create_file,
    prepare_output_folder,
    open_file,
    unique_file_name,
)
from shelfmill.llm.seekable_zstd import SeekableReader, SeekableWriter
from shelfmill.llm.tokenizing import SLICE_BYTES, broadcast_encoder
from shelfmill.operators.ordering import SortedRows, max_before, sum_before
from shelfmill.runtime import materialize, repartition_by_key
from shelfmill.sources.storage import Location

_TOKENS_PER_BATCH = 2**20


def write_tokens(
    corpus: Corpus,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    frame_bytes: int = 2**17,
    file_tokens: int = 2**28,
    level: int = 3,
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write the token ids and a manifest to `folder`.

    Smaller frames make single-document reads cheaper but compress worse. A task rolls over to a new file after
    writing `file_tokens` tokens. A null or empty text is stored as just `end_id`, long texts span multiple frames,
    and an empty corpus produces an empty manifest. See `Corpus` for the handling of null ids, duplicate rows and
    extra columns.
    """
    if frame_bytes < 1:
        raise ValueError("frame_bytes must be at least 1")
    spark = corpus.rows.sparkSession
    folder = prepare_output_folder(spark, folder)
    write_partition = partial(
        _write,
        folder,
        broadcast_encoder(spark, tokenizer_file, end_id),
        frame_bytes,
        file_tokens,
        level,
    )
    sorted_df = (
        corpus.texts().repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    files_df = sorted_df.mapInArrow(
        write_partition,
        "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long",
    )
    manifest = SortedRows.of(materialize(files_df), ["first_doc_id"]).with_running(
        [], start=sum_before("n_tokens")
    )
    manifest.rows.write.parquet(f"{folder}/{MANIFEST}")


def read_tokens(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Return doc_id, start, n_tokens and ids for all stored documents, or only those whose doc_id is in `wanted`.

    `start` is the document's global token offset, and `ids` holds little-endian unsigned 32-bit integers. Only
    frames containing requested documents are read; null, duplicate and unknown doc_ids are ignored. A checksum
    mismatch fails the job.
    """
    files_df = spark.read.parquet(f"{folder}/{MANIFEST}")
    requests_df = (
        files_df.select("file", "start")
        if wanted is None
        else _group_requests_by_file(files_df, wanted)
    )
    return repartition_by_key(requests_df, "file").mapInArrow(
        partial(_read_token_batches, Location(spark, folder).uri()),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Reader for a single token file, for use in a Spark task or a training program."""

    def __init__(self, file: pa.NativeFile):
        self._reader = SeekableReader(file)
        metadata = self._reader.metadata()
        self._width = metadata[0]
        self.doc_ids, self.lengths = np.frombuffer(metadata[1:], "<i8").reshape(-1, 2).T
        self.bounds = lengths_to_offsets(self.lengths)

    def ids(self, indices: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids of the documents at the given indices into `doc_ids`."""
        byte_ranges = zip(
            (self._width * self.bounds[indices]).tolist(),
            (self._width * self.bounds[indices + 1]).tolist(),
        )
        return np.frombuffer(
            b"".join(self._reader.read(*byte_range) for byte_range in byte_ranges),
            f"<u{self._width}",
        )


def _group_requests_by_file(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Group the requested doc_ids by file, using a sort-based as-of join on each file's first doc_id."""
    file_starts_df = files.select(
        F.col("first_doc_id").alias("doc_id"),
        F.struct("start", "file", "last_doc_id").alias("own"),
    )
    requests_df = wanted.select(F.col("doc_id").cast("long")).distinct()
    merged = SortedRows.of(
        file_starts_df.unionByName(requests_df, allowMissingColumns=True),
        ["doc_id", F.isnull("own")],
    )
    return (
        merged.with_running([], home=max_before("own"))
        .rows.filter(F.isnull("own") & (F.col("doc_id") <= F.col("home.last_doc_id")))
        .groupBy("home.file", "home.start")
        .agg(F.collect_list("doc_id").alias("wanted"))
    )


def _write(
    folder: str,
    encoder: Broadcast,
    frame_bytes: int,
    file_tokens: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches_by_bytes(batches, min(SLICE_BYTES, file_tokens))
    for first_batch in slices:
        file_name = unique_file_name(".tokens.zst")
        index_chunks = []
        n_tokens = 0
        with create_file(f"{folder}/{file_name}") as file:
            writer = SeekableWriter(file, frame_bytes, level)
            for batch in chain([first_batch], slices):
                ids, offsets = encoder.value.encode(batch["text"])
                writer.write(ids.tobytes())
                index_chunks.append(
                    np.column_stack([batch["doc_id"], np.diff(offsets)])
                )
                n_tokens += len(ids)
                if n_tokens >= file_tokens:
                    break
            index = np.concatenate(index_chunks).astype("<i8")
            writer.finish(bytes([encoder.value.dtype.itemsize]) + index.tobytes())
        doc_id_range = {"first_doc_id": index[0, 0], "last_doc_id": index[-1, 0]}
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "file": file_name,
                    **doc_id_range,
                    "n_docs": len(index),
                    "n_tokens": n_tokens,
                }
            ]
        )


def _read_token_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{request['file']}") as file:
            token_file = TokenFile(file)
            requested_indices = np.flatnonzero(
                np.isin(token_file.doc_ids, request.get("wanted", token_file.doc_ids))
            )
            batch_offsets = find_run_offsets(
                np.cumsum(token_file.lengths[requested_indices]) // _TOKENS_PER_BATCH
            )
            for start, end in zip(batch_offsets, batch_offsets[1:]):
                indices = requested_indices[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[indices],
                        "start": request["start"] + token_file.bounds[indices],
                        "n_tokens": token_file.lengths[indices],
                        "ids": to_binary_array(
                            token_file.ids(indices).astype("<u4"),
                            lengths_to_offsets(token_file.lengths[indices]),
                        ),
                    }
                )
