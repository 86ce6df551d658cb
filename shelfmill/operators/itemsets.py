"""Frequent itemsets and association rules (Agrawal and Srikant, 1994).

Candidates are generated by extending frequent itemsets one item at a time. They are counted with ordinary
aggregations, which combine before the shuffle and spill to disk, so very common items need no skew handling.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.joins import Lookup
from shelfmill.runtime import (
    materialize_with_count,
    materialize_measured,
    repartition_by_key,
)

# Above this basket size, pair counting is distributed across tasks instead of running in the one that reads it.
LONG_BASKET_THRESHOLD = 200
# Maximum number of frequent items to inline as literals in the query plan.
_MAX_LISTED_ITEMS = 2_000


@dataclass(frozen=True)
class Baskets:
    """Materialized `rows` of basket_id and items (a sorted array of distinct non-null items), with size statistics."""

    rows: DataFrame
    n_baskets: int
    most_items: int

    @classmethod
    def of(cls, df: DataFrame) -> "Baskets":
        renamed = df.toDF("basket_id", "items")
        materialized, metrics = materialize_measured(
            renamed, n_baskets=F.count("*"), most_items=F.max(F.size("items"))
        )
        return cls(materialized, metrics["n_baskets"], metrics["most_items"] or 0)


@dataclass(frozen=True)
class FrequentSets:
    """Frequent itemsets mined from `n_baskets` baskets. `sets` has the columns itemset and n_baskets."""

    sets: DataFrame
    n_baskets: int

    @classmethod
    def mine(
        cls, baskets: Baskets, min_support: float, min_baskets: int = 1
    ) -> "FrequentSets":
        """Find all itemsets, of any size, that occur in at least `min_baskets` baskets and meet `min_support`."""
        min_count = max(
            min_baskets, math.ceil(Fraction(str(min_support)) * baskets.n_baskets)
        )
        is_frequent = F.col("n_baskets") >= min_count
        frequent_items = Lookup.of(item_counts(baskets).filter(is_frequent))
        levels = [
            frequent_items.rows.select(F.array("item").alias("itemset"), "n_baskets")
        ]

        # Most baskets are duplicates once infrequent items are removed, so process each distinct one with a weight.
        weighted_baskets = (
            _filter_basket_items(baskets.rows, frequent_items)
            .groupBy("items")
            .agg(F.count("*").alias("weight"))
        )
        occurrences = _extend_itemsets(_init_itemsets(weighted_baskets).drop("items"))
        while True:
            extendable, n_extendable = materialize_with_count(
                occurrences.filter(F.size("later") > 0)
            )
            if n_extendable == 0:
                return cls(reduce(DataFrame.unionByName, levels), baskets.n_baskets)
            candidates = _extend_itemsets(extendable)
            level = Lookup.of(
                candidates.groupBy("itemset")
                .agg(F.sum("weight").alias("n_baskets"))
                .filter(is_frequent)
            )
            levels.append(level.rows)
            occurrences = level.join(candidates, ["itemset"], "left_semi")

    def rules(self, min_confidence: float) -> DataFrame:
        """Generate all association rules from the frequent itemsets that meet `min_confidence`.

        Returns antecedent, consequent, n_baskets, support, confidence and lift.
        """

        def filter_by_mask(bit: int) -> Column:
            return F.filter("itemset", lambda _, index: F.getbit("split", index) == bit)

        n_splits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), F.size("itemset")) - 2
        )
        candidates = (
            self.sets.filter(F.size("itemset") > 1)
            .withColumn("split", F.explode(F.sequence(F.lit(1), n_splits)))
            .select(
                filter_by_mask(1).alias("antecedent"),
                filter_by_mask(0).alias("consequent"),
                "n_baskets",
            )
        )
        counts = Lookup.of(self.sets)
        for name in ("antecedent", "consequent"):
            candidates = counts.renamed(itemset=name, n_baskets=f"n_{name}").join(
                candidates, [name], "inner"
            )
        confidence = F.col("n_baskets") / F.col("n_antecedent")
        return candidates.filter(confidence >= min_confidence).select(
            "antecedent",
            "consequent",
            "n_baskets",
            (F.col("n_baskets") / self.n_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("n_consequent") / self.n_baskets)).alias("lift"),
        )


def apply_association_rules(baskets: Baskets, rules: DataFrame) -> DataFrame:
    """Recommend items that are not already in each basket, using rules with a single-item consequent.

    Returns basket_id, item, confidence and n_rules. To avoid testing each basket against every rule, its subsets
    are extended one item at a time, and only while they are a prefix of some antecedent.
    """
    rules = rules.filter(F.size("consequent") == 1)
    is_full_antecedent = F.col("length") == F.size("antecedent")
    prefixes = Lookup.of(
        rules.withColumn(
            "length", F.explode(F.sequence(F.lit(1), F.size("antecedent")))
        )
        .select(
            F.slice("antecedent", 1, F.col("length")).alias("itemset"),
            F.when(is_full_antecedent, F.col("consequent")[0]).alias("item"),
            F.when(is_full_antecedent, F.col("confidence")).alias("confidence"),
        )
        .distinct()
    )
    max_length = prefixes.rows.agg(F.max(F.size("itemset"))).first()[0] or 1

    extendable = _init_itemsets(baskets.rows)
    rule_matches = []
    for _ in range(max_length):
        prefix_matches = prefixes.join(
            _extend_itemsets(extendable), ["itemset"], "inner"
        )
        rule_matches.append(
            prefix_matches.filter(~F.array_contains("items", F.col("item")))
        )
        extendable = prefix_matches.filter(F.isnull("item")).select(extendable.columns)
    recommendations = reduce(DataFrame.unionByName, rule_matches).groupBy(
        "basket_id", "item"
    )
    return recommendations.agg(
        F.max("confidence").alias("confidence"), F.count("*").alias("n_rules")
    )


def item_counts(baskets: Baskets) -> DataFrame:
    """Count the baskets that contain each item, returning item and n_baskets."""
    return (
        baskets.rows.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("n_baskets"))
    )


def pair_counts(
    baskets: Baskets,
    counts: Lookup,
    min_baskets: int = 1,
    long_basket_threshold: int = LONG_BASKET_THRESHOLD,
) -> DataFrame:
    """Return item_a, item_b, n_both, n_a and n_b for item pairs that co-occur in at least `min_baskets` baskets.

    `counts` holds the result of `item_counts`. Items too infrequent to qualify are pruned from long baskets first.
    """

    def explode_items(df: DataFrame) -> DataFrame:
        return df.select("items", F.posexplode("items").alias("place", "item_a"))

    is_long = F.size("items") > long_basket_threshold
    exploded = explode_items(baskets.rows.filter(~is_long))
    if baskets.most_items > long_basket_threshold:
        pruned = _filter_basket_items(
            baskets.rows.filter(is_long),
            counts.subset(F.col("n_baskets") >= min_baskets, "item"),
        )
        exploded = exploded.union(
            repartition_by_key(explode_items(pruned), "item_a", "items")
        )
    pairs = (
        exploded.select("item_a", F.explode(_after("items", "place")).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("n_both"))
        .filter(F.col("n_both") >= min_baskets)
    )
    for suffix in "ab":
        pairs = counts.renamed(item=f"item_{suffix}", n_baskets=f"n_{suffix}").join(
            pairs, [f"item_{suffix}"], "inner"
        )
    return pairs.select("item_a", "item_b", "n_both", "n_a", "n_b")


def _filter_basket_items(baskets: DataFrame, allowed_items: Lookup) -> DataFrame:
    """Keep only `allowed_items` in each basket. A small lookup is inlined to avoid an explode and a shuffle."""
    if allowed_items.is_small and allowed_items.n_rows <= _MAX_LISTED_ITEMS:
        allowed_values = [row.item for row in allowed_items.rows.collect()]
        return baskets.withColumn(
            "items", F.filter("items", lambda item: item.isin(allowed_values))
        )
    filtered = allowed_items.join(
        baskets.select("basket_id", F.explode("items").alias("item")),
        ["item"],
        "left_semi",
    )
    return filtered.groupBy("basket_id").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _after(array_col: str, index_col: str) -> Column:
    return F.slice(array_col, F.col(index_col) + 2, F.size(array_col))


def _init_itemsets(baskets: DataFrame) -> DataFrame:
    return baskets.withColumns(
        {"itemset": F.slice("items", 1, 0), "later": F.col("items")}
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each `itemset` with each subsequent item in its basket (`later`), producing one row per extension."""
    updates = {
        "itemset": F.array_append("itemset", F.col("_item")),
        "later": _after("later", "_place"),
    }
    return (
        itemsets.select("*", F.posexplode("later").alias("_place", "_item"))
        .withColumns(updates)
        .drop("_place", "_item")
    )
