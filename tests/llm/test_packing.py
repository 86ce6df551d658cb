"""Tests that sequence packing preserves every token, leaves no gaps and places similar documents together."""

import random
from itertools import groupby, product

import numpy as np
import pytest

from shelfmill.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from shelfmill.llm.tokenizing import default_tokenizer_file
from tests.llm.support import BLANK_TEXTS, corpus, generate_text
from tests.support import assert_rows, frame

TOPICS = ["sun moon star sky", "cat dog cow pig", "one two six ten"]
TOPIC_TEXTS = {
    n: " ".join(random.Random(n).choices(TOPICS[n % 3].split(), k=200))
    for n in range(60)
}
TEXTS = (
    BLANK_TEXTS | TOPIC_TEXTS | {70: generate_text(0, 20_000), 71: "a tie", 72: "a tie"}
)
SEQUENCE_LENGTH = 100


def pack(spark):
    return pack_documents(
        corpus(spark, TEXTS), default_tokenizer_file(), 1, SEQUENCE_LENGTH
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return pack(spark).orderBy("sequence_id", "offset").collect()


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions))).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(keys)))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_each_token_is_packed_exactly_once(pieces, encode):
    tokens_by_doc = {doc_id: [] for doc_id in TEXTS}
    for piece in pieces:
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and len(piece.ids) == 4 * piece.length > 0
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: encode(text) + [1] for doc_id, text in TEXTS.items()
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)


def test_sequences_have_no_gaps_and_all_but_the_last_are_full(pieces):
    global_offset = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, SEQUENCE_LENGTH
        ) and piece.offset + piece.length <= SEQUENCE_LENGTH
        global_offset += piece.length


def test_clusters_documents_by_topic_and_breaks_ties_by_id(pieces):
    doc_order = [piece.doc_id for piece in pieces if piece.start == 0]
    assert (
        len(list(groupby(doc_id % 3 for doc_id in doc_order if doc_id in TOPIC_TEXTS)))
        <= 8
    )
    assert doc_order.index(72) == doc_order.index(71) + 1


def test_packing_is_independent_of_partitioning(spark, pieces, few_tasks):
    assert_rows(pack(spark), pieces)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (7, 0, 2, 1, to_bytes(1)),
        (8, 0, 0, 2, to_bytes(5, 6)),
        (9, 1, 0, 2, to_bytes(7, 1)),
    ]
    pieces_df = frame(
        spark,
        "doc_id long, sequence_id long, offset long, length long, ids binary",
        rows,
    )
    expected = [
        (0, 3, [8, 7], [0, 2], to_bytes(5, 6, 1, 300, 300)),
        (1, 2, [9], [0], to_bytes(7, 1)),
    ]
    assert_rows(assemble_sequences(pieces_df, pad_id=300, sequence_length=5), expected)
