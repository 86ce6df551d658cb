"""Tests for exact deduplication, against a plain Python reference that groups by normalised text."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from shelfmill.llm import corpus as corpus_module
from shelfmill.llm import exact_dedup
from tests.llm.support import BLANK_TEXTS, corpus, generate_text
from tests.support import assert_rows

TEXTS = BLANK_TEXTS | {
    1: "a  b",
    2: "a\t\r\n\v\fb",
    3: "a b ",
    4: "A b",
    5: "a\xa0b",
    6: "\n",
    7: generate_text(0, 200_000),
    8: generate_text(0, 200_000).replace(" ", "\n"),
    9: generate_text(0, 200_000) + ".",
    **{
        n: "the hot text" if n % 3 == 0 else generate_text(n, 5) for n in range(10, 100)
    },
}


def expected(texts):
    normalised = {
        doc_id: re.sub(r"[ \t-\r]+", " ", text or "") for doc_id, text in texts.items()
    }
    for doc_id, text in normalised.items():
        group = [other_id for other_id in texts if normalised[other_id] == text]
        yield doc_id, min(group), len(group), doc_id == min(group), hashlib.sha256(
            text.encode()
        ).hexdigest()


def test_groups_duplicates_by_normalised_text(spark, few_tasks):
    assert_rows(
        exact_dedup.find_exact_duplicates(corpus(spark, TEXTS)), expected(TEXTS)
    )


def test_resolves_fingerprint_and_digest_collisions_by_comparing_bytes(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("always the same"))
    actual_df = exact_dedup.find_exact_duplicates(
        corpus(spark, TEXTS), false_suspect_rate=1
    ).drop("text_sha256")
    assert_rows(actual_df, [row[:-1] for row in expected(TEXTS)])


def test_screen_flags_only_duplicates_as_candidates(spark, few_tasks):
    candidates_df = (
        exact_dedup.screen(corpus(spark, TEXTS), 1e-9)
        .filter("text IS NOT NULL")
        .select(F.explode("doc_ids"))
    )
    assert_rows(candidates_df, [row[:1] for row in expected(TEXTS) if row[2] > 1])


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_removes_duplicates_and_preserves_all_columns(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(corpus_module, "MAX_BROADCAST_ROWS", max_broadcast)
    documents = corpus(spark, {1: None, 2: "x  y", 3: "", 4: "x y", 5: "z"})
    deduplicated_df = exact_dedup.drop_exact_duplicates(documents)
    assert deduplicated_df.schema == documents.rows.schema
    assert_rows(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(1, None, "kept"), (2, "x  y", "kept"), (5, "z", "kept")],
    )
