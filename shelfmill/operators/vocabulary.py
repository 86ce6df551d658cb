"""Validation and fuzzy matching of a string column against a vocabulary of valid spellings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.operators.edit_distance import find_nearest_matches
from shelfmill.operators.joins import Lookup
from shelfmill.runtime import materialize, repartition_by_key

PAGE_SIZE = 256
# Up to this many names, comparing each invalid row with all of them is cheaper than deduplicating the values first.
_MAX_NAMES_PER_ROW = 32
# For larger vocabularies, matches within this edit distance are found through an index instead of scanning every page.
_INDEXED_DISTANCE = 2

Cost = Callable[[Column, Column], Column]
Prepare = Callable[[Column], Column]


def _identity(text: Column) -> Column:
    return text


class Vocabulary:
    """Valid spellings, built from a DataFrame with two columns: the name and its position in the list.

    The size is checked on construction. A vocabulary that fits on one page is inlined in the plan as a literal and
    needs no join or shuffle. A larger one stays distributed and is only compared with distinct values.
    """

    def __init__(self, names: DataFrame, page_size: int = PAGE_SIZE):
        self._entries = names.toDF("name", "position")
        self._page_size = page_size
        first_page = self._entries.orderBy("position").limit(page_size + 1).collect()
        self._names = (
            [entry.name for entry in first_page]
            if len(first_page) <= page_size
            else None
        )

    @classmethod
    def of(
        cls, spark: SparkSession, names: Sequence[str], page_size: int = PAGE_SIZE
    ) -> "Vocabulary":
        """Create a vocabulary from a Python list."""
        entries = F.posexplode(F.lit(list(names)).cast("array<string>")).alias(
            "position", "name"
        )
        return cls(
            spark.range(1, numPartitions=1).select(entries).select("name", "position"),
            page_size,
        )

    def with_listed(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add `output_col`, a flag for values that exactly match a vocabulary entry. It is null for null values."""
        if self._names is not None:
            return df.withColumn(
                output_col, F.when(F.isnotnull(column), F.col(column).isin(self._names))
            )
        lookup = Lookup.of(
            self._entries.select(
                F.col("name").alias(column), F.lit(True).alias(output_col)
            ).distinct()
        )
        is_valid = F.when(F.isnotnull(column), F.isnotnull(output_col))
        return lookup.join(df, [column]).select(*df.columns, is_valid.alias(output_col))

    def with_nearest(
        self, df: DataFrame, column: str, max_distance: int, output_col: str
    ) -> DataFrame:
        """Add `output_col`, the spelling with the smallest edit distance, breaking ties by code-point order.

        The result is null if the value is null or no spelling is within `max_distance`.
        """
        if self._names and len(self._names) <= _MAX_NAMES_PER_ROW:
            return df.withColumn(
                output_col, _find_nearest_name(F.col(column), self._names, max_distance)
            )

        def edit_distance(value: Column, spelling: Column) -> Column:
            return F.nullif(F.levenshtein(value, spelling, max_distance), F.lit(-1))

        values_df = materialize(
            df.select(F.col(column).alias("value")).dropna().distinct()
        )
        near_df = find_nearest_matches(
            values_df,
            self._entries.select("name"),
            min(max_distance, _INDEXED_DISTANCE),
        )
        matches = Lookup.of(near_df.select("probe", "target").toDF("value", "name"))
        if max_distance > _INDEXED_DISTANCE:
            fallback_df = self.best_matches(
                matches.join(values_df, ["value"], "left_anti"),
                edit_distance,
                ties_by="name",
            )
            matches = Lookup.of(
                matches.rows.unionByName(fallback_df.select("value", "name"))
            )
        return (
            matches.renamed(value=column, name=output_col)
            .join(df, [column])
            .select(*df.columns, output_col)
        )

    def best_matches(
        self,
        df: DataFrame,
        cost_fn: Cost,
        preprocess: Prepare = _identity,
        ties_by: str = "position",
    ) -> DataFrame:
        """Add the name and cost of the lowest-cost spelling to a DataFrame with distinct strings in `value`.

        `cost_fn(value, spelling)` receives both after `preprocess`, and may return null to exclude a spelling. Ties are
        broken by the smallest `ties_by`, either 'position' or 'name'.
        """

        def score_entry(entry: Column) -> Column:
            cost = cost_fn(F.col("prepared"), entry["prepared"]).alias("cost")
            return F.struct(
                cost, entry[ties_by].alias("tie"), entry["name"].alias("name")
            )

        best = F.array_min(
            F.filter(
                F.transform("page", score_entry),
                lambda candidate: candidate["cost"].isNotNull(),
            )
        )
        prepared_df = repartition_by_key(
            df.withColumn("prepared", preprocess(F.col("value"))), "value"
        )
        matches_df = (
            self._beside_pages(prepared_df, preprocess)
            .groupBy(df.columns)
            .agg(F.min(best).alias("best"))
        )
        return matches_df.select(*df.columns, "best.name", "best.cost")

    def with_ties(self, matches_df: DataFrame, cost_fn: Cost) -> DataFrame:
        """Add n_ties, the number of spellings with the lowest cost, to the output of `best_matches`."""
        n_ties = F.size(
            F.filter(
                "page",
                lambda entry: cost_fn(F.col("value"), entry["name"]) == F.col("cost"),
            )
        )
        return (
            self._beside_pages(matches_df)
            .groupBy(matches_df.columns)
            .agg(F.sum(n_ties).alias("n_ties"))
        )

    def _beside_pages(
        self, df: DataFrame, preprocess: Prepare = _identity
    ) -> DataFrame:
        """Cross join `df` with the vocabulary pages. Each `page` is an array of (name, position, prepared) structs."""

        def build_entry(name: Column, position: Column) -> Column:
            return F.struct(
                name.alias("name"),
                position.alias("position"),
                preprocess(name).alias("prepared"),
            )

        if self._names:
            entries = (
                build_entry(F.lit(name), F.lit(position))
                for position, name in enumerate(self._names)
            )
            return df.withColumn("page", F.array(*entries))
        n_pages = self._entries.count() // self._page_size + 1
        pages_df = self._entries.groupBy(
            F.pmod(F.hash("name"), F.lit(n_pages)).alias("page_no")
        ).agg(
            F.collect_list(build_entry(F.col("name"), F.col("position"))).alias("page")
        )
        exploded_df = df.withColumn(
            "page_no", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
        )
        return Lookup.of(pages_df).join(exploded_df, ["page_no"])


def _find_nearest_name(
    value: Column, names: Sequence[str], max_distance: int
) -> Column:
    """Find the nearest name in a short list, running the cheapest checks first.

    Most values match exactly, and most others are one edit away, where a non-matching name is rejected within its
    first few characters. Only the remaining values need the full edit distance to every name.
    """
    names = sorted(names)
    exact_match = F.when(value.isNull() | value.isin(names), value)
    if max_distance < 1:
        return exact_match

    def score_name(name: Column) -> Column:
        return F.struct(
            F.levenshtein(value, name, max_distance).alias("distance"),
            name.alias("name"),
        )

    names_array = F.lit(names)
    single_edit_matches = F.filter(
        names_array, lambda name: F.levenshtein(value, name, 1) == 1
    )
    candidates = F.filter(
        F.transform(names_array, score_name),
        lambda candidate: candidate["distance"] >= 0,
    )
    return exact_match.otherwise(
        F.coalesce(F.get(single_edit_matches, 0), F.array_min(candidates)["name"])
    )
