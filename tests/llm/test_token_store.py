"""Tests that token IDs match the reference tokenizer and round-trip through storage. File corruption is simulated."""

import io
import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmill.llm import token_store
from shelfmill.llm.seekable_zstd import CorruptFileError, SeekableReader, SeekableWriter
from shelfmill.llm.tokenizing import Encoder, default_tokenizer_file
from tests.llm.support import BLANK_TEXTS, corpus, fail_first_attempt, generate_text
from tests.support import assert_rows, frame

TEXTS = dict(
    sorted(
        (
            BLANK_TEXTS
            | {7: generate_text(0, 30_000)}
            | {10 * n: generate_text(n, 20) for n in range(40)}
        ).items()
    )
)
FRAGMENTS = [
    *" \n\t\xa0\x85 　\x1cé😀.,'7",
    "  ",
    "word",
    " word",
    "'s",
    "<|endoftext|>",
]
CONTENT = np.random.default_rng(0).bytes(1_000)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer_file()).read_text(), end_id=0)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode(text) + [0] for text in texts
    ]


def test_falls_back_to_full_text_encoding_and_supports_32_bit_ids():
    tokenizer_json = (
        Path(default_tokenizer_file()).with_name("word_bpe_49k.json").read_text()
    )
    truncating_config = json.loads(tokenizer_json) | {
        "truncation": {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    }
    ids, _ = Encoder(json.dumps(truncating_config), end_id=70_000).encode(
        pa.array(["Some  Words, and more"])
    )
    expected = Tokenizer.from_str(tokenizer_json).encode(
        "Some  Words, and more", add_special_tokens=False
    )
    assert ids.tolist() == [*expected.ids, 70_000]


@pytest.fixture
def seekable():
    writer = SeekableWriter(buffer := io.BytesIO(), frame_bytes=100, level=1)
    for start in range(0, len(CONTENT), 333):
        writer.write(CONTENT[start : start + 333])
    writer.finish(b"about it")
    return bytearray(buffer.getvalue())


def test_seekable_file_supports_range_reads_and_standard_decompression(seekable):
    reader = SeekableReader(pa.BufferReader(seekable))
    assert reader.metadata() == b"about it"
    for start, end in [(0, 1_000), (0, 0), (99, 101), (100, 200), (999, 1_000)]:
        assert reader.read(start, end) == CONTENT[start:end]
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(seekable, read_across_frames=True)
        .read()
        == CONTENT
    )


def test_detects_corrupt_frames_on_read_and_truncation_on_open(seekable):
    seekable[50] ^= 1
    reader = SeekableReader(pa.BufferReader(seekable))
    assert reader.read(100, 1_000) == CONTENT[100:]
    with pytest.raises(CorruptFileError, match="Frame 0"):
        reader.read(99, 101)
    for truncated in (seekable[:-1], seekable[1:], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(pa.BufferReader(truncated))


def test_reads_all_or_selected_documents_after_write_retries(
    spark, few_tasks, encode, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        token_store, "create_file", fail_first_attempt(token_store.create_file)
    )
    store_dir = str(tmp_path / "a store")
    documents_df = corpus(spark, TEXTS)
    token_store.write_tokens(
        documents_df,
        store_dir,
        default_tokenizer_file(),
        0,
        frame_bytes=101,
        file_tokens=500,
    )
    assert (
        len(list(Path(store_dir).glob("*.zst")))
        > spark.read.parquet(f"{store_dir}/manifest.parquet").count()
        > 3
    )

    ids = {
        doc_id: np.array(encode(text) + [0], "<u4") for doc_id, text in TEXTS.items()
    }
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids[doc_id]), ids[doc_id].tobytes())
        for doc_id, offset in zip(ids, offsets)
    ]
    assert_rows(token_store.read_tokens(spark, store_dir), expected)

    requested_ids = [None, 5, 7, 7, *BLANK_TEXTS, *range(0, 400, 30)]
    subset_df = token_store.read_tokens(
        spark, store_dir, frame(spark, "doc_id long", zip(requested_ids))
    )
    assert_rows(subset_df, [row for row in expected if row[0] in requested_ids])
    with pytest.raises(FileExistsError):
        token_store.write_tokens(documents_df, store_dir, default_tokenizer_file(), 0)
