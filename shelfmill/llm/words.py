"""Vectorised tokenisation and word hashing for batches of texts, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmill.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
    get_bytes_and_offsets,
)


class Words(NamedTuple):
    """A tokenised batch of texts, stored as offsets into a shared byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` spans word indices `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = False, separators: bytes = b""
    ) -> "Words":
        """Split texts on ASCII whitespace and `separators`. `lower` lowercases ASCII letters only."""
        data, offsets = get_bytes_and_offsets(texts)
        table = bytes.maketrans(
            b"\t\n\v\f\r" + separators, b" " * (5 + len(separators))
        )
        # Pad the buffer so that an 8-byte read from any offset in a word stays in bounds.
        data = np.frombuffer(
            data.tobytes().translate(table.lower() if lower else table) + b" " * 8,
            np.uint8,
        )
        in_word = data != ord(" ")
        continues_word = np.zeros(len(data), bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:])
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word ^ continues_word)
        ends = np.flatnonzero(in_word[:-1] ^ continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self.bytes_at(self.starts, lengths)) + lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_words] - 1) // 8
        offsets = 8 * concat_ranges(1, n_blocks)
        word_idx = np.repeat(long_words, n_blocks)
        blocks = splitmix64(
            self.bytes_at(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
            ^ splitmix64(offsets)
        )
        hashes[long_words] += np.add.reduceat(blocks, lengths_to_offsets(n_blocks)[:-1])
        return hashes

    def bytes_at(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack the first `lengths` bytes (at most eight) at each offset into a uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] << (64 - 8 * np.minimum(lengths, 8)).astype(
            np.uint64
        )
