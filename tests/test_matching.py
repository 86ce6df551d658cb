"""Test edit-distance joins, vocabularies and connected components against brute-force implementations.

All strings, including misspellings, are synthetic.
"""

import random
from itertools import combinations, product
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shelfmill.operators import edit_distance
from shelfmill.operators.components import connected_components
from shelfmill.operators.edit_distance import find_nearest_matches, find_one_edit_edges
from shelfmill.operators.vocabulary import Vocabulary
from shelfmill.plans import spelling
from tests.awkward import COMPANIES
from tests.support import (
    as_dict,
    assert_rows,
    frame,
    levenshtein,
    listing,
    write_tables,
)


def words(seed, n):
    """Generate up to n distinct short strings, about half with a long common prefix.

    The alphabet is small so that many pairs have a low edit distance.
    """
    rng = random.Random(seed)
    generated = {
        rng.choice(["", "Series X "])
        + "".join(rng.choices("abé😀", k=rng.randrange(7)))
        for _ in range(n)
    }
    return sorted(generated)


def texts(spark, names):
    return frame(spark, "text string", zip(names))


def nearest(probe, names, max_distance):
    distance, name = min((levenshtein(probe, name), name) for name in names)
    return (name, distance) if distance <= max_distance else None


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.mark.parametrize(
    ("max_distance", "comparisons"), [(0, 25), (1, 1), (2, 25), (2, 2)]
)
def test_finds_all_nearest_matches_regardless_of_block_size(
    spark, max_distance, comparisons
):
    probes, targets = words(1, 150), words(2, 150)
    actual = find_nearest_matches(
        texts(spark, probes), texts(spark, targets), max_distance, comparisons
    )
    matches = {probe: nearest(probe, targets, max_distance) for probe in probes}
    assert_rows(
        actual.select("probe", "target", "distance"),
        [(p, *match) for p, match in matches.items() if match],
    )


def test_shared_boilerplate_does_not_cause_row_explosion(spark):
    rng = random.Random(6)
    boilerplate = "".join(rng.choices("abcdefgh ", k=900))

    def make_description(code):
        text = f"{boilerplate[:200]}{code}{boilerplate[200:]}"
        pos = rng.randrange(900)
        return (
            text[:pos]
            + rng.choice(["", "#", f"#{text[pos]}", text[pos], text[pos]])
            + text[pos + 1 :]
        )

    probes, targets = (
        {make_description("".join(rng.choices("0123é😀", k=7))) for _ in range(150)}
        for _ in range(2)
    )
    with mock.patch.object(
        edit_distance, "_ready_to_cut", wraps=edit_distance._ready_to_cut
    ) as split_spy:
        actual = find_nearest_matches(
            texts(spark, probes), texts(spark, targets), 2, comparisons_per_member=8
        )
    assert max(call.args[1].count() for call in split_spy.call_args_list) <= 2 * len(
        targets
    )

    all_pairs = frame(
        spark, "probe string, target string", product(probes, targets)
    ).repartition(8)
    matches = (
        all_pairs.select(
            "probe", F.levenshtein("probe", "target", 2).alias("d"), "target"
        )
        .filter("d >= 0")
        .collect()
    )
    best_matches = {
        probe: (probe, distance, target)
        for probe, distance, target in sorted(matches, reverse=True)
    }
    assert len(best_matches) > 5
    assert_rows(actual, best_matches.values())


@pytest.mark.parametrize("comparisons", [25, 1])
def test_one_edit_edges_yield_same_components_as_brute_force(spark, comparisons):
    names = words(3, 160)
    edges = find_one_edit_edges(texts(spark, names), comparisons).collect()
    assert all(levenshtein(*edge) == 1 for edge in edges)
    assert find_connected_components(edges) == find_connected_components(
        pair for pair in combinations(names, 2) if levenshtein(*pair) == 1
    )


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1_000, n) for n in range(1_001, 1_200)]
        + [(-1, -2), (-2, -1)]
    )
    actual = connected_components(
        frame(spark, "a long, b long", [*edges, (500, 500), (None, 3)])
    ).rows.collect()
    assert find_connected_components(actual) == find_connected_components(edges)


@pytest.mark.parametrize(
    ("n_names", "page_size", "max_distance"),
    [(12, 256, 0), (12, 256, 2), (60, 256, 3), (60, 8, 3)],
    ids=["exact", "short_list", "one_page", "many_pages"],
)
def test_correction_matches_brute_force_for_any_vocabulary_size(
    spark, n_names, page_size, max_distance
):
    names = words(4, n_names)[::-1]
    spellings = [*words(5, 60), "z" * 80]
    vocabulary = Vocabulary.of(spark, names, page_size)
    df = texts(spark, [None, *spellings, *spellings[:5]])

    corrected = vocabulary.with_listed(
        vocabulary.with_nearest(df, "text", max_distance, "name"), "text", "listed"
    )
    expected = {
        text: (text, (nearest(text, names, max_distance) or [None])[0], text in names)
        for text in spellings
    }
    assert_rows(
        corrected,
        [(None, None, None), *(expected[text] for text in spellings + spellings[:5])],
    )


@pytest.mark.parametrize("page_size", [256, 2])
def test_ties_are_counted_and_broken_by_vocabulary_order(spark, page_size):
    vocabulary = Vocabulary.of(spark, ["KS", "Obrix", "KQ", "KT", "Plume"], page_size)
    matches = vocabulary.best_matches(
        frame(spark, "value string", [("K",), ("Obrin",)]), F.levenshtein
    )
    assert_rows(
        vocabulary.with_ties(matches, F.levenshtein),
        [("K", "KS", 1, 3), ("Obrin", "Obrix", 1, 1)],
    )


def test_empty_vocabulary_returns_no_matches(spark):
    vocabulary = Vocabulary.of(spark, [])
    df = texts(spark, ["Obrix"])
    assert_rows(vocabulary.with_nearest(df, "text", 50, "name"), [("Obrix", None)])
    assert_rows(vocabulary.with_listed(df, "text", "listed"), [("Obrix", False)])


def test_blended_score_corrects_extra_and_reordered_words_but_not_unrelated_names(
    spark, tmp_path
):
    expected = {
        "Obrix": "Obrix",
        "OBRIX Computers, Ltd": "Obrix",
        "The Ulmaré Company": "Ulmaré",
        "Roth, Fenn": "Fenn Roth",
        "Fen Roth": "Fenn Roth",
        "KQ Computers, Ltd": "KQ",
        "Wyddagh": "Wyddagh",
        "ri": "ri",
        "nan": "nan",
        "": "",
        None: None,
    }
    data_dir = write_tables(
        tmp_path,
        laptop_feed=[listing(n, company=company) for n, company in enumerate(expected)],
        valid_companies=[
            {"company": name, "list_pos": n} for n, name in enumerate(COMPANIES)
        ],
    )
    corrected = spelling.correct_company_by_blended_score(spark, data_dir)
    assert as_dict(corrected, "company", "corrected_company") == expected


def test_blended_score_is_at_least_full_string_similarity(spark, tiny_tables):
    scores = (
        spelling.correct_company_by_blended_score(spark, tiny_tables)
        .select("company", "score")
        .dropna()
    )
    names = [
        row.company.lower()
        for row in spark.read.parquet(
            f"{tiny_tables}/valid_companies.parquet"
        ).collect()
    ]
    for company, score in scores.distinct().collect():
        if company.isalpha():
            similarity = max(
                100 * (1 - levenshtein(company.lower(), n) / max(len(company), len(n)))
                for n in names
            )
            assert similarity - 1e-9 <= score <= 100
