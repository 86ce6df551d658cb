"""Tests for the array helpers and encodings shared by the operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmill.llm import arrays, golomb
from shelfmill.llm.words import Words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.text("aAbé😀\0\xa0 \t\n\v\f\r", max_size=30), max_size=6))
def test_words_split_on_ascii_whitespace_and_hash_all_bytes(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], lower=True)
    expected = [re.findall(r"[^ \t-\r]+", text.replace("A", "a")) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    expected_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(expected_words))
        == len(set(hashes))
        == len(set(zip(expected_words, hashes)))
    )


def test_similar_long_words_have_distinct_hashes():
    words = ["x" * n + "y" + "x" * (40 - n) for n in range(41)] + [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    assert len(set(Words.of(pa.array(words)).hashes())) == len(words)


@hypothesis_settings
@given(st.lists(st.integers(0, 2**62)))
def test_golomb_codes_round_trip(values):
    sorted_values = np.array(sorted(values * 2), np.int64)
    assert (
        golomb.decode(golomb.encode(sorted_values)).tolist() == sorted_values.tolist()
    )


def test_golomb_encoded_size_is_close_to_delta_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 2**12, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12 + 1.7


def test_pack_by_address_groups_rows_and_preserves_order():
    ids = np.arange(-(2**63), -(2**63) + 3_000)
    fractions = np.linspace(0, 1, 3_000, dtype=np.float32)
    packed = pa.table(arrays.pack_by_address(ids % 3 * 70_000, ids, fractions))
    assert packed["address"].to_pylist() == [0, 70_000, 140_000]
    actual_ids, actual_fractions = arrays.unpack_columns(packed[1:2])
    assert (
        actual_ids.tolist() == ids[ids % 3 == 1].tolist()
        and actual_fractions.tolist() == fractions[ids % 3 == 1].tolist()
    )
    assert arrays.pack_by_address(ids[:0], ids[:0]).num_rows == 0


def test_slices_batches_by_bytes_without_splitting_texts():
    batch = pa.record_batch({"text": ["ab", "", "cd", "e" * 9, "f"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in arrays.slice_batches_by_bytes([batch[:0], batch], 4)
    ]
    assert slices == [["ab", "", "cd"], ["e" * 9], ["f"]]
