"""Vectorised NumPy operations on Arrow batches, and array serialisation for bulk shuffles."""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

PACKED_SCHEMA = "address long, pack binary"
_ARRAY_HEADER = "<cI"
_MIN_BLOCK_BYTES = 256


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**21, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with at most `max_bytes` in `column`. An oversized value gets its own slice."""
    # Workers are reused across tasks and would otherwise retain the combined peak memory of NumPy and Arrow.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch[column])
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its start offsets plus the final end offset."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `values` between consecutive `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the final end offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes, using the SplitMix64 shifts and multipliers."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def group_by_address(addresses: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct address with its indices in ascending order."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(addresses[order])
    for start, end in zip(offsets, offsets[1:]):
        yield int(addresses[order[start]]), order[start:end]


def pack_by_address(addresses: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Group the column values by address and serialise each group into one `PACKED_SCHEMA` row.

    Shuffling one row per word or n-gram would be several times larger and slower.
    """
    return to_packed_batch(
        {
            address: pack(*(column[idx] for column in columns))
            for address, idx in group_by_address(addresses)
        }
    )


def to_packed_batch(blobs: dict[int, bytes]) -> pa.RecordBatch:
    """Build a `PACKED_SCHEMA` batch from serialised blobs keyed by address."""
    return pa.record_batch(
        {
            "address": pa.array(blobs, pa.int64()),
            "pack": pa.array(blobs.values(), pa.binary()),
        }
    )


def unpack_columns(table: pa.Table) -> list[np.ndarray]:
    """Deserialise packed rows and concatenate their arrays column by column."""
    return [
        np.concatenate(chunks)
        for chunks in zip(*(unpack(blob.as_py()) for blob in table["pack"]))
    ]


def pack(*arrays: np.ndarray) -> bytes:
    """Serialise and compress arrays one byte plane at a time, so high-order bytes take very little space."""
    params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, window_log=17, hash_log=8
    )
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
    chunks = []
    for array in arrays:
        chunks.append(
            compressor.compress(
                struct.pack(_ARRAY_HEADER, array.dtype.char.encode(), len(array))
            )
        )
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            chunks.append(compressor.compress(np.ascontiguousarray(plane)))
            if len(plane) >= _MIN_BLOCK_BYTES:
                chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(blob: bytes) -> list[np.ndarray]:
    """Decompress and deserialise the arrays written by `pack`."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(blob)
    arrays, offset = [], 0
    while offset < len(data):
        dtype_code, length = struct.unpack_from(_ARRAY_HEADER, data, offset)
        offset += struct.calcsize(_ARRAY_HEADER)
        array = np.empty(length, dtype_code.decode())
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            plane[:] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        arrays.append(array)
    return arrays
