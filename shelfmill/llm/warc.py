"""Read and write WARC 1.1 archives using a DataFrame of payload chunks.

Payloads are streamed between Spark and the files as rows containing a record id, a chunk number and a bounded number
of bytes. The writer compresses each chunk directly into the record's gzip member. The reader emits each chunk as soon
as it is read, with the running payload length and digest. Neither needs to buffer a whole record.
"""

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmill.llm.arrays import slice_batches_by_bytes
from shelfmill.llm.corpus import Corpus, broadcast_if_small
from shelfmill.llm.files import (
    MANIFEST,
    create_file,
    prepare_output_folder,
    open_file,
    unique_file_name,
)
from shelfmill.operators.joins import Lookup, salted_join
from shelfmill.runtime import materialize, repartition_by_key
from shelfmill.sources.storage import Location

CHUNK_BYTES = 2**16
CHUNKS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)
# Standard WARC profile for a revisit record whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES, _BATCH_ROWS = 2**22, 2_000
_MAX_HEADER_BYTES = 2**24


class MalformedArchiveError(OSError):
    """Raised when an archive is truncated or has invalid WARC syntax."""


def write_archives(
    pages: Corpus,
    folder: str,
    url_column: str = "url",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = 10**9,
) -> None:
    """Write WARC archives and a manifest to `folder`, with one record per page and its UTF-8 text as the payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response, and the others as revisits that reference it and store no payload. Payloads are compared by SHA-256
    because SHA-1 collisions can be forged. The WARC-Page-ID header stores the page id. Each task rolls over to a new
    file once the current one reaches `file_bytes`.

    Null text becomes an empty payload, and long text is written in chunks. A null or empty URL becomes about:blank,
    and characters that are invalid in a header are percent-encoded. An empty corpus produces an empty manifest. See
    `Corpus` for null ids, duplicate rows and extra columns.
    """
    _validate_chunk_size(chunk_bytes)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(
        prepare_output_folder(pages.rows.sparkSession, folder),
        uuid.uuid4(),
        date,
        file_bytes,
    )
    records_df = pages.texts(url=F.col(url_column).cast("string")).select(
        "doc_id",
        "url",
        F.col("text").cast("binary").alias("payload"),
        F.octet_length("text").alias("n_bytes"),
    )
    deduped_df = records_df.join(
        broadcast_if_small(_find_revisits(records_df, min_revisit_bytes)),
        "doc_id",
        "left",
    ).withColumns(
        {
            "sha1": F.unhex(F.sha1("payload")),
            "payload": F.when(F.isnull("refers_to"), F.col("payload")).otherwise(b""),
        }
    )
    chunk_no = F.col("chunk_no")
    last_chunk_no = F.expr(f"int(greatest(length(payload) - 1, 0) div {chunk_bytes})")
    chunks_df = deduped_df.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).withColumns(
        {
            "data": F.substring("payload", 1 + chunk_no * chunk_bytes, chunk_bytes),
            "is_last": chunk_no == last_chunk_no,
        }
    )
    manifest_df = chunks_df.drop("payload").mapInArrow(
        writer.write, "file string, n_records long, n_bytes long"
    )
    manifest_df.write.parquet(f"{writer.folder}/{MANIFEST}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return archive paths from the folder's manifest, or list WARC files recursively if there is no manifest."""
    if Location(spark, f"{folder}/{MANIFEST}").exists():
        manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
        return manifest_df.select(
            F.concat(F.lit(f"{Location(spark, folder).uri()}/"), "file").alias("path")
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_chunks(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives in `archives_df` (path) into `CHUNKS_SCHEMA` rows.

    Chunks hold at most `chunk_bytes` and are numbered from 0. A record without a payload yields one empty chunk.
    `digest_so_far` is the base32 SHA-1 of the payload up to the end of the chunk. The last chunk includes the
    record's headers, with lowercase names.
    """
    _validate_chunk_size(chunk_bytes)
    paths_df = repartition_by_key(archives_df.select("path"), "path")
    return paths_df.mapInArrow(
        partial(_read_chunk_batches, chunk_bytes), from_arrow_schema(CHUNKS_SCHEMA)
    )


def summarise_records(chunks_df: DataFrame) -> DataFrame:
    """Return record_id, page_id, url, record_type, refers_to, payload_bytes, payload_digest and is_intact per record.

    Length and digest are computed from the bytes read. A revisit takes them from the referenced record, whose page_id
    is `refers_to`; they are null if that record is missing. `is_intact` compares the computed and declared digests.
    """
    headers = F.col("headers")
    records_df = materialize(
        chunks_df.where("is_last").select(
            "record_id",
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            headers["warc-refers-to"].alias("original"),
            headers["warc-payload-digest"].alias("declared"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    stored_df = records_df.where(~is_revisit)
    originals_df = stored_df.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    # Hint a sort-merge join: Spark estimates the records' size from the small file list and would broadcast them.
    revisits_df = salted_join(
        records_df.where(is_revisit).drop(*payload_cols),
        originals_df.hint("merge"),
        ["original"],
    )
    is_intact = (
        F.upper("declared") == F.concat(F.lit("SHA1:"), "payload_digest")
    ).alias("is_intact")
    return stored_df.unionByName(revisits_df, allowMissingColumns=True).select(
        "record_id",
        "page_id",
        "url",
        "record_type",
        "refers_to",
        *payload_cols,
        is_intact,
    )


def stream_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Lazily yield `CHUNKS_SCHEMA` rows from one uncompressed archive."""
    while version := archive.readline(_MAX_HEADER_BYTES):
        if version.isspace():
            continue
        headers, _ = _read_headers(archive, _MAX_HEADER_BYTES)
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise MalformedArchiveError(
                f"Expected a WARC record with a length, found {version[:40]!r}"
            )
        remaining = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            remaining -= _read_headers(archive, min(remaining, _MAX_HEADER_BYTES))[1]

        digest, n_bytes = hashlib.sha1(), 0
        for chunk_no in count():
            data = archive.read(min(chunk_bytes, remaining))
            if remaining and not data:
                raise MalformedArchiveError(
                    f"The record {headers.get('warc-record-id')} is cut short"
                )
            digest.update(data)
            n_bytes = n_bytes + len(data)
            remaining = remaining - len(data)
            yield {
                "record_id": headers.get("warc-record-id"),
                "chunk_no": chunk_no,
                "is_last": not remaining,
                "data": data,
                "bytes_so_far": n_bytes,
                "digest_so_far": base64.b32encode(digest.digest()).decode(),
                "headers": None if remaining else headers,
            }
            if not remaining:
                break


def _validate_chunk_size(chunk_bytes: int) -> None:
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")


def _find_revisits(records_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return doc_id and refers_to for pages whose duplicate payload is stored in another page's record."""
    digests_df = materialize(
        records_df.where(F.col("n_bytes") >= min_bytes).select(
            "doc_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.max("doc_id").alias("refers_to"), F.count("*").alias("n_pages")
    )
    duplicates_df = Lookup.of(groups_df.where(F.col("n_pages") > 1)).join(
        digests_df, ["digest"], "inner"
    )
    return duplicates_df.where(F.col("doc_id") != F.col("refers_to")).select(
        "doc_id", "refers_to"
    )


@dataclass(frozen=True)
class _WarcWriter:
    """Write payload chunks to gzipped WARC files.

    Record ids are derived from `namespace` and the page id, so any task can reference any record.
    """

    folder: str
    namespace: uuid.UUID
    date: str
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(
            batch.to_pylist()
            for batch in slice_batches_by_bytes(batches, column="data")
        )
        for first_chunk in chunks:
            file_name = unique_file_name(".warc.gz")
            n_records = 0
            n_bytes = 0
            with create_file(f"{self.folder}/{file_name}") as file:
                for chunk in chain([first_chunk], chunks):
                    if chunk["chunk_no"] == 0:
                        compressor = zlib.compressobj(
                            level=3, wbits=16 + zlib.MAX_WBITS
                        )
                        n_bytes += file.write(compressor.compress(self._head(chunk)))
                    n_bytes += file.write(compressor.compress(chunk["data"]))
                    if chunk["is_last"]:
                        n_bytes += file.write(
                            compressor.compress(b"\r\n\r\n") + compressor.flush()
                        )
                        n_records += 1
                        if n_bytes >= self.file_bytes:
                            break
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "n_records": n_records, "n_bytes": n_bytes}]
            )

    def _record_id(self, page_id: int) -> str:
        return f"<{uuid.uuid5(self.namespace, str(page_id)).urn}>"

    def _head(self, page: dict) -> bytes:
        """Build the WARC and HTTP headers that precede a record's payload."""
        is_revisit = page["refers_to"] is not None
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n"
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": self._record_id(page["doc_id"]),
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(
                page["url"] or "about:blank", safe=string.punctuation
            ),
            "WARC-Page-ID": page["doc_id"],
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http) + (0 if is_revisit else page["n_bytes"]),
        }
        if is_revisit:
            headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(page["refers_to"]),
            }
        return "\r\n".join(
            [
                "WARC/1.1",
                *(f"{name}: {value}" for name, value in headers.items()),
                "",
                http,
            ]
        ).encode()


def _read_headers(archive: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to the next empty line and return the fields and the number of bytes read."""
    fields, name, n_bytes = {}, "", 0
    while line := archive.readline(max_bytes - n_bytes):
        n_bytes += len(line)
        if not (text := line.decode(errors="replace").rstrip("\r\n")):
            break
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields, n_bytes


def _read_chunk_batches(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as file:
            is_gzipped = file.read_at(2, 0) == b"\x1f\x8b"
            file.seek(0)
            buffered = io.BufferedReader(file, 2**20)
            rows, n_bytes = [], 0
            for row in stream_chunks(
                gzip.GzipFile(fileobj=buffered) if is_gzipped else buffered, chunk_bytes
            ):
                rows.append(row)
                n_bytes += len(row["data"])
                if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, CHUNKS_SCHEMA)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, CHUNKS_SCHEMA)
