"""Tests for the Jaccard similarity join, against a brute-force all-pairs reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfmill.llm import jaccard_join, shingle_sets
from shelfmill.llm.set_trie import SetTrie
from tests.llm.support import BLANK_TEXTS, corpus, apply_random_edits, generate_text
from tests.support import assert_rows


def make_numbered_text(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


TEXTS = BLANK_TEXTS | {
    1: "Two words",
    2: "two\n WORDS",
    3: "É b",
    4: "é b",
    # Sharing three of four shingles is exactly at the threshold; 74 of 100 is just below it.
    5: make_numbered_text(0, 8),
    6: make_numbered_text(0, 7),
    7: make_numbered_text(100, 204),
    8: make_numbered_text(100, 178),
    9: generate_text(1, 50_000),
    10: apply_random_edits(generate_text(1, 50_000), 0, 900),
    # A transitive chain of near-duplicates whose first and last documents share no shingles.
    **{20 + n: make_numbered_text(1_000 + 5 * n, 1_044 + 5 * n) for n in range(12)},
    # A cluster of near-duplicates around the threshold, including some exact duplicates.
    **{
        100 + n: apply_random_edits(generate_text(2, 70), n % 45, n % 4)
        for n in range(60)
    },
    # Otherwise dissimilar documents that share one passage.
    **{
        200 + n: f"{generate_text(3, 60)} {generate_text(200 + n, 4 + n)}"
        for n in range(20)
    },
}


def shingles(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


SHINGLE_SETS = {doc_id: shingles(text) for doc_id, text in TEXTS.items()}
PAIR_SIMILARITIES = {
    (a, b): len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
    / len(SHINGLE_SETS[a] | SHINGLE_SETS[b])
    for a, b in combinations(sorted(SHINGLE_SETS), 2)
    if SHINGLE_SETS[a] & SHINGLE_SETS[b]
    and 4 * len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
    >= 3 * len(SHINGLE_SETS[a] | SHINGLE_SETS[b])
}


def groups():
    components = {doc_id: doc_id for doc_id in SHINGLE_SETS}
    for a, b in PAIR_SIMILARITIES:
        min_label, max_label = sorted([components[a], components[b]])
        components = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in components.items()
        }
    return [
        (doc_id, len(SHINGLE_SETS[doc_id]), components[doc_id])
        for doc_id in SHINGLE_SETS
    ]


@pytest.fixture
def crowded(monkeypatch, as_if_large):
    """Force blocks to split into many parts and the shared passage's shingles to count as hot keys."""
    monkeypatch.setattr(jaccard_join, "_TOKENS_PER_PART", 400)
    monkeypatch.setattr(shingle_sets, "_SAMPLING", 1)
    monkeypatch.setattr(shingle_sets, "_HOT_SAMPLES", 15)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_set_trie_finds_each_similar_pair_once(threshold):
    rng = random.Random(0)
    sets = [
        sorted(rng.sample(range(span), rng.randint(span // 3, span)))
        for span in [2, 9, 150] * 30
    ] + [[999], []]
    lengths = np.array([len(members) for members in sets])
    sizes = lengths + [rng.choice([0, 0, 1]) or not members for members in sets]
    trie = SetTrie(np.array(sum(sets, [])), lengths, sizes)
    actual_pairs = [
        (*sorted([query_id, match_id]), overlap)
        for query_id, match_ids, overlaps in trie.similar(
            threshold, np.arange(len(sets))
        )
        for match_id, overlap in zip(match_ids, overlaps)
    ]
    overlaps = [
        (a, b, len({*sets[a]} & {*sets[b]}))
        for a, b in combinations(range(len(sets)), 2)
    ]
    assert sorted(actual_pairs) == [
        (a, b, n)
        for a, b, n in overlaps
        if n >= threshold * int(sizes[a] + sizes[b] - n)
    ]


def test_groups_are_connected_components_of_similar_pairs(spark):
    assert (
        (5, 6) in PAIR_SIMILARITIES
        and (9, 10) in PAIR_SIMILARITIES
        and (7, 8) not in PAIR_SIMILARITIES
        and (3, 4) not in PAIR_SIMILARITIES
    )
    assert_rows(jaccard_join.find_near_duplicate_groups(corpus(spark, TEXTS)), groups())


def test_splitting_blocks_preserves_groups(spark, crowded):
    assert_rows(jaccard_join.find_near_duplicate_groups(corpus(spark, TEXTS)), groups())


def test_pairs_represent_identical_sets_by_min_doc_id(spark, crowded):
    pairs_df, members_df = jaccard_join.find_similar_pairs(corpus(spark, TEXTS))
    canonical_ids = {
        doc_id: (
            min(
                other_id
                for other_id in SHINGLE_SETS
                if SHINGLE_SETS[other_id] == SHINGLE_SETS[doc_id]
            )
            if SHINGLE_SETS[doc_id]
            else doc_id
        )
        for doc_id in SHINGLE_SETS
    }
    assert_rows(
        members_df,
        [
            (doc_id, len(SHINGLE_SETS[doc_id]), canonical_ids[doc_id])
            for doc_id in SHINGLE_SETS
        ],
    )
    assert_rows(
        pairs_df,
        [
            (a, b, similarity)
            for (a, b), similarity in PAIR_SIMILARITIES.items()
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.find_near_duplicate_groups(None, threshold=0)
