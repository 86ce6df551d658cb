"""Tests for frequent itemsets, association rules and pair counts, checked against brute-force subset enumeration."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfmill.operators.itemsets import (
    Baskets,
    FrequentSets,
    apply_association_rules,
    item_counts,
    pair_counts,
)
from shelfmill.operators.joins import Lookup
from shelfmill.plans import topics, topics_sql
from shelfmill.sources.versioned import Table
from tests.support import assert_rows, assert_dataframes_equal, frame, run_sql

SCHEMA = "basket_id long, items array<string>"


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    item_groups = ["abcde", "ade", "axy", "z"]
    return [
        sorted({"hot", *rng.choices(rng.choice(item_groups), k=rng.randrange(7))})
        for _ in range(100)
    ]


def subsets(items):
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in combinations(items, size)
    ]


def test_itemsets_rules_and_recommendations_match_brute_force(
    spark, baskets, at_any_size
):
    counts = Counter(subset for items in baskets for subset in subsets(items))
    frequent = {subset: n for subset, n in counts.items() if n >= 7}
    expected_rules = [
        (
            list(antecedent),
            list(consequent),
            n,
            n / 100,
            n / counts[antecedent],
            n / counts[antecedent] / (counts[consequent] / 100),
        )
        for itemset, n in frequent.items()
        for antecedent in subsets(itemset)[:-1]
        for consequent in [tuple(item for item in itemset if item not in antecedent)]
        if n / counts[antecedent] >= 0.6
    ]
    recommendations = {}
    for basket_id, items in enumerate(baskets):
        for antecedent, consequent, _, _, confidence, _ in expected_rules:
            if (
                len(consequent) == 1
                and set(antecedent) <= set(items)
                and consequent[0] not in items
            ):
                recommendations.setdefault((basket_id, consequent[0]), []).append(
                    confidence
                )

    transactions = Baskets.of(frame(spark, SCHEMA, enumerate(baskets)))
    # 0.07 * 100 is slightly above 7 in floating point; an itemset in exactly 7 baskets must still meet min_support.
    itemsets = FrequentSets.mine(transactions, min_support=0.07)
    assert 7 in frequent.values() and max(map(len, frequent)) >= 4
    assert_rows(itemsets.sets, [(list(subset), n) for subset, n in frequent.items()])
    assert_rows(itemsets.rules(0.6), expected_rules)
    assert_rows(
        apply_association_rules(transactions, itemsets.rules(0.6)),
        [(*key, max(c), len(c)) for key, c in recommendations.items()],
    )


def test_infrequent_items_are_pruned_from_large_baskets(spark):
    large_basket = ["a", "b", *(f"rare{n:05}" for n in range(20_000))]
    transactions = Baskets.of(
        frame(spark, SCHEMA, [(0, large_basket), (1, ["a", "b"])])
    )
    assert_rows(
        FrequentSets.mine(transactions, 0.0, min_baskets=2).sets,
        [(["a"], 2), (["b"], 2), (["a", "b"], 2)],
    )
    assert_rows(
        pair_counts(transactions, Lookup.of(item_counts(transactions)), min_baskets=2),
        [("a", "b", 2, 2, 2)],
    )


@pytest.mark.parametrize(("min_baskets", "long_basket"), [(1, 200), (1, 2), (20, 2)])
def test_pair_counts_match_brute_force(spark, baskets, min_baskets, long_basket):
    counts = Counter(subset for items in baskets for subset in subsets(items))
    transactions = Baskets.of(frame(spark, SCHEMA, enumerate(baskets)))
    expected = [
        (*pair, n, counts[pair[:1]], counts[pair[1:]])
        for pair, n in counts.items()
        if len(pair) == 2
    ]
    pairs_df = pair_counts(
        transactions, Lookup.of(item_counts(transactions)), min_baskets, long_basket
    )
    assert_rows(pairs_df, [pair for pair in expected if pair[2] >= min_baskets])


def test_popular_topics_are_written_to_table(spark, awkward_tables, tmp_path):
    assert_dataframes_equal(
        topics.popular_topics(spark, awkward_tables, str(tmp_path)),
        Table(spark, tmp_path / "topics").read(),
    )


def test_stricter_thresholds_write_fewer_rules(spark, awkward_tables, tmp_path):
    topics.tag_association_rules(
        spark, awkward_tables, str(tmp_path), min_support=0.1, min_confidence=0.7
    )
    _, default_rules = run_sql(awkward_tables, topics_sql.ASSOCIATION_RULES)
    strict_rules = [rule for rule in default_rules if rule[3] >= 0.1 and rule[4] >= 0.7]
    assert 0 < len(strict_rules) < len(default_rules)
    assert_rows(Table(spark, tmp_path / "rules").read(), strict_rules)
