"""Batch lookups against a shop's inventory: by id, price, budget and gift amount."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import schemas
from shelfmill.functions.logic import holds
from shelfmill.operators.intervals import range_join, summarise_ranges, get_value_range
from shelfmill.operators.joins import Lookup, join_lookups
from shelfmill.operators.neighbours import build_neighbour_lookup
from shelfmill.operators.ordering import SortedRows, min_after, with_row_number
from shelfmill.operators.pair_sums import PairSums
from shelfmill.plans.ingest import STOCK_CSV, ingest
from shelfmill.runtime import run_concurrently, new_staging_path, materialize
from shelfmill.sources.tables import read_table
from shelfmill.sources.versioned import publish

REQUEST_KINDS = ("id", "price", "above", "range", "promotion")
_VALUE_COLUMNS = [*schemas.DESCRIPTION.names, "price"]


class Inventory:
    """Batch lookups over stock rows with row_no, laptop_id, the description columns and a price in whole euros.

    An id may appear in several rows; the latest row holds the laptop's current values. *Price order* sorts
    laptops by current price, breaking ties by the first occurrence of the id.

    Price lookups use an aggregate with one row per distinct price, computed once. They are therefore unaffected
    by price skew, and a value that is requested many times is looked up only once.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Inventory":
        """Read the inventory table from `data_dir`."""
        return cls(read_table(spark, data_dir, "inventory"))

    @classmethod
    def from_csv(cls, spark: SparkSession, path: str, output: str) -> "Inventory":
        """Load a CSV file with a header and integer prices, quarantining malformed lines under `output`."""
        return cls(ingest(spark, path, output, STOCK_CSV))

    @cached_property
    def ids(self) -> DataFrame:
        """The distinct laptop ids. Persist these to avoid scanning or shuffling the stock for each request batch."""
        return self.rows.select("laptop_id").distinct()

    def current(self, *columns: str) -> DataFrame:
        """Return one row per laptop_id with the latest values of `columns`, plus n_versions and first_row_no."""
        return self.rows.groupBy("laptop_id").agg(
            *(F.max_by(name, "row_no").alias(name) for name in columns),
            F.count("*").alias("n_versions"),
            F.min("row_no").alias("first_row_no"),
        )

    def in_price_order(self) -> DataFrame:
        """Return each laptop's current row with n_versions and its 1-based price_position."""
        return with_row_number(
            self.current(*_VALUE_COLUMNS), ["price", "first_row_no"], "price_position"
        ).drop("first_row_no")

    def upgrades(self) -> DataFrame:
        """For each laptop, find the next higher-priced one of the same company and type (next_id, next_price)."""
        group_keys = ["company", "type_name"]
        laptops = materialize(self.current(*group_keys, "price"))
        levels = (
            laptops.dropna()
            .groupBy(*group_keys, "price")
            .agg(F.min_by("laptop_id", "first_row_no").alias("next_id"))
        )
        next_level = min_after(F.struct(F.col("price").alias("next_price"), "next_id"))
        next_levels = (
            SortedRows.of(levels, [*group_keys, "price"])
            .with_running(group_keys, step=next_level)
            .rows
        )
        joined = Lookup.of(next_levels.select(*group_keys, "price", "step.*")).join(
            laptops, [*group_keys, "price"]
        )
        return joined.select("laptop_id", "price", "next_id", "next_price")

    def by_id(self, requests: DataFrame) -> DataFrame:
        """Add `found` and the current values of the laptop with the request's laptop_id."""
        laptops = self._narrowed_to(requests).current(*_VALUE_COLUMNS)
        joined = Lookup.of(laptops).join(requests, ["laptop_id"])
        return joined.select(
            *requests.columns, F.isnotnull("n_versions").alias("found"), *_VALUE_COLUMNS
        )

    def by_price(self, requests: DataFrame) -> DataFrame:
        """Add n_laptops, the number priced at exactly `amount`, and the laptop_id of the first in price order."""
        joined = self._levels.renamed(price="amount", first_id="laptop_id").join(
            requests, ["amount"]
        )
        return joined.select(*requests.columns, "n_laptops", "laptop_id").fillna(
            {"n_laptops": 0}
        )

    def next_dearer(self, requests: DataFrame) -> DataFrame:
        """Add laptop_id and price of the first laptop in price order that costs more than `amount`."""
        neighbours = build_neighbour_lookup(
            self._levels.rows, "price", requests.select("amount")
        )
        joined = neighbours.renamed(probe="amount").join(requests, ["amount"])
        return joined.select(
            *requests.columns, F.col("above.first_id").alias("laptop_id"), "above.price"
        )

    def range_ends(self, requests: DataFrame) -> DataFrame:
        """Add the first laptop costing at least min_price and the last costing at most max_price.

        Each bound is looked up independently; in_range indicates whether any laptop is priced between the two.
        """
        endpoints = self._with_neighbours(requests, self._bound_neighbours(requests))
        return endpoints.select(
            *requests.columns,
            "at_least.first_id",
            F.col("at_least.price").alias("first_price"),
            "at_most.last_id",
            F.col("at_most.price").alias("last_price"),
            holds(F.col("at_least.price") <= F.col("max_price")).alias("in_range"),
        )

    def range_summary(self, requests: DataFrame) -> DataFrame:
        """Add laptop and company counts and price statistics for the range from min_price to max_price."""
        bounds = ["min_price", "max_price"]
        stats = summarise_ranges(
            self.current("company", "price"), "price", "company", requests, *bounds
        )
        stat_columns = [
            "n_laptops",
            "n_companies",
            "lowest_price",
            "highest_price",
            "avg_price",
        ]
        joined = Lookup.of(stats.toDF(*bounds, *stat_columns)).join(requests, bounds)
        return joined.select(*requests.columns, *stat_columns).fillna(
            0, ["n_laptops", "n_companies"]
        )

    def within(self, budgets: DataFrame) -> DataFrame:
        """Join each budget to every laptop priced from its min_price to its max_price; null means unbounded."""
        laptops = self.current("company", "product", "price").drop(
            "n_versions", "first_row_no"
        )
        return range_join(
            laptops,
            "price",
            budgets,
            "min_price",
            "max_price",
            get_value_range(self.rows, "price"),
        )

    def can_spend(self, requests: DataFrame) -> DataFrame:
        """Add `possible`: whether `amount` equals one price or the sum of two. The same price may be used twice.

        All prices in the file are considered, including superseded ones.
        """
        joined = self._spendable(requests).join(requests, ["amount"])
        return joined.select(
            *requests.columns, holds(F.col("possible")).alias("possible")
        )

    def pairs_costing(self, requests: DataFrame) -> DataFrame:
        """Add n_pairs, the count of distinct-laptop pairs costing `amount`, and the pair with the widest price gap."""
        sums = PairSums(self._levels.rows.select("price", "n_laptops")).reaching(
            requests.select("amount")
        )
        pairs = sums.toDF("amount", "n_pairs", "low_price").withColumn(
            "high_price", F.expr("amount - low_price")
        )
        # Take the first laptop at the low price and the last at the high price, so they differ even at equal prices.
        id_lookups = {
            "low_price": self._levels.renamed(price="low_price", first_id="low_id"),
            "high_price": self._levels.renamed(price="high_price", last_id="high_id"),
        }
        pairs_with_ids = join_lookups(pairs, id_lookups, "inner").select(
            *pairs.columns, "low_id", "high_id"
        )
        joined = (
            Lookup.of(pairs_with_ids).join(requests, ["amount"]).fillna({"n_pairs": 0})
        )
        return joined.select(
            *requests.columns, "n_pairs", "low_id", "low_price", "high_id", "high_price"
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return request_id, kind, found, first_id and last_id for a mixed batch, deduplicating retried requests.

        A request whose kind isn't in `REQUEST_KINDS` is reported as not found.
        """
        kind, amount = F.col("kind"), F.col("amount")
        id_requests = requests.filter(kind == "id").select(
            "request_id", "kind", "laptop_id"
        )
        price_requests = requests.filter(~kind.eqNullSafe("id")).select(
            "request_id",
            "kind",
            F.when(kind == "promotion", amount).alias("amount"),
            F.when(kind == "range", F.col("min_price"))
            .when(kind.isin("price", "above"), amount)
            .alias("min_price"),
            F.when(kind == "range", F.col("max_price")).alias("max_price"),
        )
        # Deduplicate and materialize once, since every lookup, hot-key sample and join reads these DataFrames.
        id_requests, price_requests = run_concurrently(
            requests.sparkSession,
            *(
                partial(materialize, df.distinct())
                for df in (id_requests, price_requests)
            ),
        )
        id_lookup, neighbours, amount_lookup = run_concurrently(
            requests.sparkSession,
            lambda: self._stocked(id_requests),
            lambda: self._bound_neighbours(price_requests),
            lambda: self._spendable(price_requests),
        )

        level = (
            F.when(kind == "price", F.col("at"))
            .when(kind == "above", F.col("above"))
            .otherwise(F.col("at_least"))
        )
        answers = (
            self._with_neighbours(price_requests, neighbours, amount=amount_lookup)
            .select(
                "request_id",
                "kind",
                "possible",
                level["first_id"].alias("first_id"),
                "at_most.last_id",
            )
            .unionByName(
                id_lookup.join(id_requests, ["laptop_id"]), allowMissingColumns=True
            )
        )
        found = (
            holds(F.col("possible")) | F.isnotnull("first_id") | F.isnotnull("last_id")
        )
        return answers.select(
            "request_id", "kind", found.alias("found"), "first_id", "last_id"
        )

    @cached_property
    def _levels(self) -> Lookup:
        """One row per current price, with the laptop count and the first and last laptop ids in price order."""
        return Lookup.of(
            self.current("price")
            .groupBy("price")
            .agg(
                F.count("*").alias("n_laptops"),
                F.min_by("laptop_id", "first_row_no").alias("first_id"),
                F.max_by("laptop_id", "first_row_no").alias("last_id"),
            )
        )

    @cached_property
    def _purchases(self) -> PairSums:
        """Pair sums with two items per price, to allow reuse, and a zero-price sentinel for single-laptop purchases."""
        price_counts = self.rows.select("price", F.lit(2).alias("n")).distinct()
        zero_price_row = self.rows.sparkSession.range(1, numPartitions=1).select(
            F.lit(0), F.lit(1)
        )
        return PairSums(price_counts.union(zero_price_row).groupBy("price").sum("n"))

    def _spendable(self, requests: DataFrame) -> Lookup:
        sums = self._purchases.reaching(requests.select("amount"))
        return Lookup.of(sums.select("amount", F.lit(True).alias("possible")))

    def _stocked(self, requests: DataFrame) -> Lookup:
        if self.ids.is_cached:
            matched_ids = self.ids.join(
                requests.select("laptop_id").distinct().hint("shuffle_hash"),
                "laptop_id",
            )
        else:
            matched_ids = self._narrowed_to(requests).ids
        return Lookup.of(matched_ids.withColumn("first_id", F.col("laptop_id")))

    def _narrowed_to(self, requests: DataFrame) -> "Inventory":
        """Prefilter the stock to a superset of the requested ids. Small batches need a scan but no shuffle."""
        requested_ids = Lookup.of(requests.select("laptop_id").distinct())
        return Inventory(requested_ids.prefilter(self.rows, ["laptop_id"]))

    def _bound_neighbours(self, requests: DataFrame) -> Lookup:
        bounds = requests.select(F.explode(F.array("min_price", "max_price")))
        return build_neighbour_lookup(
            self._levels.rows.drop("n_laptops"), "price", bounds
        )

    @staticmethod
    def _with_neighbours(
        requests: DataFrame, neighbours: Lookup, **extra_lookups: Lookup
    ) -> DataFrame:
        """Join the price levels `at`, `above` and `at_least` min_price and `at_most` max_price, and `extra_lookups`."""
        lower = neighbours.renamed(probe="min_price")
        upper = neighbours.renamed(
            probe="max_price", below="below_max", at="at_max", above="above_max"
        )
        joined = join_lookups(
            requests, {"min_price": lower, "max_price": upper, **extra_lookups}
        )
        return joined.withColumns(
            {
                "at_least": F.coalesce("at", "above"),
                "at_most": F.coalesce("at_max", "below_max"),
            }
        )


def run_requests(inventory: Inventory, requests: DataFrame, output: str) -> DataFrame:
    """Process a mixed batch of requests and publish the results to the table `<output>/answers`."""
    return publish(inventory.answer(requests), f"{output}/answers")


def _read_requests(
    spark: SparkSession, data_dir: str, kind: str, *columns: str
) -> DataFrame:
    requests = read_table(spark, data_dir, "lookup_requests")
    return (
        requests.filter(F.col("kind") == kind).select("request_id", *columns).distinct()
    )


def answer_inventory_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process lookup requests of every kind and write the results as a table."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return run_requests(
        Inventory.read(spark, data_dir),
        requests,
        output or new_staging_path(spark, "requests"),
    )


def inventory_price_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock row for each laptop, numbered in price order."""
    return Inventory.read(spark, data_dir).in_price_order()


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full stock row for each requested id."""
    results = Inventory.read(spark, data_dir).by_id(
        _read_requests(spark, data_dir, "id", "laptop_id")
    )
    return results.select("request_id", "found", "laptop_id", *_VALUE_COLUMNS)


def lookup_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested amount, find a laptop with exactly that price."""
    return Inventory.read(spark, data_dir).by_price(
        _read_requests(spark, data_dir, "price", "amount")
    )


def promotion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each gift amount equals the price of one laptop or the total price of two."""
    return Inventory.read(spark, data_dir).can_spend(
        _read_requests(spark, data_dir, "promotion", "amount")
    )


def promotion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each gift amount, return a pair of laptops whose prices sum to it, and the number of such pairs."""
    return Inventory.read(spark, data_dir).pairs_costing(
        _read_requests(spark, data_dir, "promotion", "amount")
    )


def next_dearer_laptop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first laptop priced above each requested amount."""
    return Inventory.read(spark, data_dir).next_dearer(
        _read_requests(spark, data_dir, "above", "amount")
    )


def next_dearer_in_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an upgrade for each laptop in stock: the next higher-priced one of the same company and type."""
    return Inventory.read(spark, data_dir).upgrades()


def price_range_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laptops at the lower and upper ends of each requested price range."""
    requests = _read_requests(spark, data_dir, "range", "min_price", "max_price")
    return (
        Inventory.read(spark, data_dir)
        .range_ends(requests)
        .drop("min_price", "max_price")
    )


def price_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laptop and company counts and price statistics for each requested price range."""
    requests = _read_requests(spark, data_dir, "range", "min_price", "max_price")
    return (
        Inventory.read(spark, data_dir)
        .range_summary(requests)
        .drop("min_price", "max_price")
    )


def laptops_within_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each campaign budget to every laptop within its price range."""
    matches = Inventory.read(spark, data_dir).within(
        read_table(spark, data_dir, "budgets")
    )
    return matches.select("budget_id", "laptop_id", "company", "product", "price")
