"""Tests for detecting benchmark items injected into synthetic documents, against brute-force pairwise intersection."""

import re

import pytest
from pyspark.sql import functions as F

from shelfmill.llm import decontamination
from tests.llm.support import BLANK_TEXTS, corpus, apply_random_edits, generate_text
from tests.support import assert_rows, frame, get_physical_plan

BENCHMARK_ITEMS = [
    *(
        (n, generate_text(n, n_words))
        for n, n_words in enumerate([5, 8, 14, 30, 60, 250])
    ),
    (0, generate_text(0, 5)),
    (0, generate_text(50, 20)),
    (None, generate_text(51, 20)),
    (7, "Two words"),
    (8, None),
    (9, "?!"),
]
TEXTS = BLANK_TEXTS | {
    1: "two, WORDS.",
    2: "two words and then some more",
    3: f"{generate_text(-1, 100_000)} {BENCHMARK_ITEMS[0][1]}",
    4: BENCHMARK_ITEMS[3][1].upper().replace(" ", ",\n "),
    # Matching three of an item's four shingles is exactly at the threshold; matching two is below it.
    5: generate_text(1, 7),
    6: generate_text(1, 6),
    **{
        100
        + n: f"{generate_text(100 + n, 3 ** (n % 7))} {apply_random_edits(BENCHMARK_ITEMS[n % 9][1], n, n % 4)} {generate_text(-n - 2, 20)}"
        for n in range(90)
    },
}


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def expected():
    for doc_id, text in TEXTS.items():
        doc_shingles = shingles(text)
        for item_id, item_shingles in {
            (n, frozenset(shingles(item_text))) for n, item_text in BENCHMARK_ITEMS
        }:
            if item_shingles and 4 * len(doc_shingles & item_shingles) >= 3 * len(
                item_shingles
            ):
                yield doc_id, item_id, len(doc_shingles & item_shingles), len(
                    item_shingles
                ), len(doc_shingles & item_shingles) / len(item_shingles)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return frame(spark, "item_id long, text string", items).withColumns(
        {"doc_id": F.lit(1), "words": F.lit(2)}
    )


def test_finds_all_contamination_without_python_udfs(spark):
    matches_df = decontamination.find_contamination(
        corpus(spark, TEXTS), benchmark(spark)
    )
    assert {1, 3, 4, 5} == {row[0] for row in expected() if row[0] < 100}
    assert_rows(matches_df, expected())
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )


def test_finds_same_matches_when_benchmark_exceeds_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    assert_rows(
        decontamination.find_contamination(
            corpus(spark, TEXTS), benchmark(spark), miss_rate=0
        ),
        expected(),
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert decontamination.drop_contaminated(
        corpus(spark, BLANK_TEXTS), benchmark(spark, [])
    ).count() == len(BLANK_TEXTS)


@pytest.mark.parametrize(
    ("size", "needed", "most"), [(10_000, 8, 10_800), (10_000, 200, 1_300), (5, 200, 0)]
)
def test_signature_length_meets_miss_rate_and_shrinks_for_larger_items(
    spark, size, needed, most
):
    (length,) = (
        spark.range(1)
        .select(decontamination.signature_length(F.lit(size), F.lit(needed), 1e-9))
        .first()
    )
    assert length <= most
    assert size < needed or max(1 - length / size, 0) ** needed <= 1e-9
