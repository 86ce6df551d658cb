"""Star schema dimensions: attributes parsed from a composite text column, with surrogate keys.

Billions of rows share a few thousand descriptions, so the texts are deduplicated first. Only the distinct values
are parsed, compared with the stored members and assigned ids. Rows then look up their id by the raw text.

All dimensions are processed together in long format: `source` identifies a row's dimension, and `parts`
holds its attributes as an array.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.joins import Lookup, join_lookups
from shelfmill.operators.ordering import SortedRows, max_before, sum_before
from shelfmill.runtime import materialize_measured


@dataclass(frozen=True)
class Dimension:
    """A dimension table `name`, whose attributes (`parts`) are parsed from the text column `source` by `split`.

    The `id` column holds the surrogate key, which is assigned in attribute order.
    """

    name: str
    id: str
    source: str
    parts: tuple[str, ...]
    split: Callable[[Column], Sequence[Column]]

    def part_columns(self) -> dict[str, Column]:
        """Map each attribute name to the expression that extracts it from the source column."""
        return dict(zip(self.parts, self.split(F.col(self.source)), strict=True))

    def owns_row(self) -> Column:
        """Return a predicate matching this dimension's long-format rows."""
        return F.col("source") == self.source

    def stack(self, dimension_df: DataFrame) -> DataFrame:
        """Convert the dimension table to long format: source, parts and id."""
        return dimension_df.select(
            F.lit(self.source), F.array(*self.parts), self.id
        ).toDF("source", "parts", "id")

    def unstack(self, members: DataFrame) -> DataFrame:
        """Extract this dimension's table from long-format members, with the id column first."""
        parts = (F.col("parts")[index] for index in range(len(self.parts)))
        return (
            members.filter(self.owns_row())
            .select("id", *parts)
            .toDF(self.id, *self.parts)
        )

    def with_first_id(self, stored: DataFrame) -> DataFrame:
        """Add first_id, the minimum id among stored rows with the same attributes."""
        return stored.join(
            stored.groupBy(*self.parts).agg(F.min(self.id).alias("first_id")),
            list(self.parts),
        )

    def own_ids(self, text_ids: Mapping[str, Lookup]) -> Lookup:
        """Return this dimension's `DimensionMembers.text_ids` lookup, renamed to its source and id columns."""
        return (
            text_ids[self.source]
            .subset(self.owns_row(), "text", "id")
            .renamed(text=self.source, id=self.id)
        )


def encode(
    rows: DataFrame, dimensions: Collection[Dimension], text_ids: Mapping[str, Lookup]
) -> DataFrame:
    """Replace each dimension's source column with its id from `DimensionMembers.text_ids`, or null if unmatched."""
    lookups = {
        dimension.source: dimension.own_ids(text_ids) for dimension in dimensions
    }
    return join_lookups(rows, lookups).drop(*lookups)


def distinct_texts(rows: DataFrame, dimensions: Collection[Dimension]) -> Lookup:
    """Return source, text, n_rows and parts for each distinct non-null value of the source columns, in one scan."""
    texts = rows.unpivot(
        [], [dimension.source for dimension in dimensions], "source", "text"
    )
    counts = (
        texts.filter(F.isnotnull("text"))
        .groupBy("source", "text")
        .agg(F.count("*").alias("n_rows"))
    )
    split_exprs = (
        F.when(dimension.owns_row(), F.array(*dimension.split(F.col("text"))))
        for dimension in dimensions
    )
    return Lookup.of(counts.withColumn("parts", F.coalesce(*split_exprs)))


class DimensionMembers:
    """The `stored` dimension members plus the new ones found by `distinct_texts`, each with one surrogate key.

    New members get consecutive ids after the maximum stored id, so existing ids never change. A member stored
    more than once resolves to its minimum id, so duplicates never cause join fan-out.
    """

    def __init__(self, stored: Mapping[Dimension, DataFrame], texts: Lookup):
        incoming = texts.rows.select("source", "parts", F.lit(None).alias("id"))
        members = (
            reduce(
                DataFrame.union,
                (dimension.stack(table) for dimension, table in stored.items()),
                incoming,
            )
            .groupBy("source", "parts")
            .agg(
                F.min("id").alias("id"),
                F.max("id").alias("last_id"),
                (F.count("id") == 0).alias("is_new"),
            )
        )
        ranked = SortedRows.of(members, ["source", "is_new", "parts"]).with_running(
            ["source"],
            last_stored=max_before("last_id"),
            n_earlier=sum_before(F.col("is_new").cast("int")),
        )
        member_id = F.coalesce(
            "id", F.zeroifnull("last_stored") + F.col("n_earlier") + 1
        )
        self._texts = texts
        self._rows, self._n_new = materialize_measured(
            ranked.rows.select("source", "parts", member_id.alias("id"), "is_new"),
            **{
                dimension.source: F.count_if(dimension.owns_row() & F.col("is_new"))
                for dimension in stored
            },
        )

    def has_new(self, dimension: Dimension) -> bool:
        """Return whether the dimension has new members to insert."""
        return self._n_new[dimension.source] > 0

    def new_rows(self, dimension: Dimension) -> DataFrame:
        """Return the rows to insert into the dimension table."""
        return dimension.unstack(self._rows.filter("is_new"))

    def text_ids(self) -> dict[str, Lookup]:
        """Return a text-to-id lookup per source column, sized separately so small ones can still be broadcast."""
        ids = self._texts.join(self._rows, ["source", "parts"], "inner").select(
            "source", "text", "id"
        )
        return Lookup.parts(
            ids, **{source: F.col("source") == source for source in self._n_new}
        )
