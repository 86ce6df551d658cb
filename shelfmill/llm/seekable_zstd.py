"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes and checksums.

The seek table and a custom metadata block are stored as skippable frames, so `zstd -d` outputs only the content.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from shelfmill.llm.arrays import lengths_to_offsets

# Magic numbers, checksum flag and binary layouts defined by the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("content", "<u4"), ("checksum", "<u4")]
)


class CorruptFileError(OSError):
    """Raised when a file is truncated or fails checksum validation."""


class SeekableWriter:
    """Compresses a byte stream into frames of `frame_bytes` uncompressed bytes each."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending, self._entries = bytearray(), []

    def write(self, content: bytes) -> None:
        self._pending += content
        while len(self._pending) >= self._frame_bytes:
            self._end_frame()

    def finish(self, metadata: bytes) -> None:
        """Flush the last frame, then write the metadata and the seek table."""
        if self._pending:
            self._end_frame()
        self._add(
            _build_skippable_frame(
                _METADATA_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._file.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _end_frame(self) -> None:
        content = bytes(self._pending[: self._frame_bytes])
        del self._pending[: self._frame_bytes]
        self._add(self._compressor.compress(content), content)

    def _add(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Random-access reader that fetches, decompresses and verifies only the frames overlapping a requested range."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._latest = file, (-1, b"")
        header_bytes = struct.calcsize(_SKIPPABLE_HEADER)
        footer_bytes = struct.calcsize(_FOOTER)
        footer_offset = max(file.size() - footer_bytes, 0)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_bytes, footer_offset).ljust(footer_bytes)
        )
        table_offset = footer_offset - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        if (
            magic != _FOOTER_MAGIC
            or flags != _HAS_CHECKSUMS
            or table_offset < header_bytes
        ):
            raise CorruptFileError("The file doesn't end in a seek table")
        self._entries = np.frombuffer(
            file.read_at(footer_offset - table_offset, table_offset), _SEEK_ENTRY_DTYPE
        )
        self._places, self._content_places = lengths_to_offsets(
            self._entries["compressed"]
        ), lengths_to_offsets(self._entries["content"])
        if self._places[-1] + header_bytes != table_offset:
            raise CorruptFileError("The seek table doesn't match the size of the file")

    def metadata(self) -> bytes:
        """Return the metadata that was passed to `SeekableWriter.finish`."""
        return self._decompress(
            len(self._entries) - 1, skip=struct.calcsize(_SKIPPABLE_HEADER)
        )

    def read(self, start: int, end: int) -> bytes:
        """Return the byte range [start, end) of the decompressed content."""
        offsets = self._content_places
        frame_indices = range(
            offsets.searchsorted(start, "right") - 1, offsets.searchsorted(end)
        )
        return b"".join(
            self._frame(i)[max(start - offsets[i], 0) : end - offsets[i]]
            for i in frame_indices
        )

    def _frame(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            content = self._decompress(frame_index)
            if (len(content), _checksum(content)) != self._entries[frame_index].item()[
                1:
            ]:
                raise CorruptFileError(f"Frame {frame_index} fails its checksum")
            self._latest = frame_index, content
        return self._latest[1]

    def _decompress(self, frame_index: int, skip: int = 0) -> bytes:
        start = self._places[frame_index] + skip
        end = self._places[frame_index + 1]
        try:
            return zstandard.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {frame_index} is damaged") from error


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
