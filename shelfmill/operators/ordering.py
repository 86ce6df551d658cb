"""Row numbering, ranking and running aggregates that never move a whole table or group into one task.

A window partitioned by a group key sorts each group in a single task. Here the rows are range-partitioned by
the group key *and* the sort key instead, so a large group can span multiple partitions (slices). Each partition is
processed independently, then adjusted by the totals of the preceding or following partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmill.functions.logic import any_of
from shelfmill.operators.joins import Lookup
from shelfmill.runtime import materialize_measured

_SLICE = "_slice"
_INDEX = "_index"
_GROUP = "_group"
# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_INDEX_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the rows strictly before, or strictly after, each row."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str
    looks_back: bool

    def frame(self, window: WindowSpec, order_col: str) -> WindowSpec:
        # Reverse the order to aggregate following rows: Spark evaluates a shrinking frame in quadratic time.
        order_by = F.asc(order_col) if self.looks_back else F.desc(order_col)
        return window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)


def _add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


def sum_before(value: Column | str) -> RunningAggregate:
    """Return a running sum over the preceding rows, 0 if there are none."""
    return RunningAggregate(F.sum, _add, value, looks_back=True)


def sum_after(value: Column | str) -> RunningAggregate:
    """Return a running sum over the following rows, 0 if there are none."""
    return RunningAggregate(F.sum, _add, value, looks_back=False)


def max_before(value: Column | str) -> RunningAggregate:
    """Return a running maximum over the preceding rows, null if there are none."""
    return RunningAggregate(F.max, F.greatest, value, looks_back=True)


def min_after(value: Column | str) -> RunningAggregate:
    """Return a running minimum over the following rows, null if there are none."""
    return RunningAggregate(F.min, F.least, value, looks_back=False)


@dataclass(frozen=True)
class SortedRows:
    """A sorted, range-partitioned DataFrame. Grouping columns (`by`) must be a prefix of the sort order."""

    sliced: DataFrame
    n_rows: int
    is_single_slice: bool

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[Column | str]) -> "SortedRows":
        """Sort `df`. Rows that tie on `order_by` share a partition, so the sort key should be unique or nearly so.

        The result is checkpointed because range boundaries are sampled and must stay the same in every later pass.
        """
        index = F.monotonically_increasing_id().bitwiseAND(2**_INDEX_BITS - 1)
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        indexed_df = sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), _INDEX: index}
        )
        sliced_df, metrics = materialize_measured(
            indexed_df, n_rows=F.count("*"), last_slice=F.max(_SLICE)
        )
        return cls(
            sliced_df, metrics["n_rows"], is_single_slice=not metrics["last_slice"]
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with any added columns, excluding the internal partition and index columns."""
        return self.sliced.drop(_SLICE, _INDEX)

    def with_running(
        self, by: Sequence[str], **aggregates: RunningAggregate
    ) -> "SortedRows":
        """Add running aggregates that reset for each group."""
        window = Window.partitionBy(_SLICE, *by)
        local_exprs = {
            name: agg.aggregate(agg.value).over(agg.frame(window, _INDEX))
            for name, agg in aggregates.items()
        }
        return self._completed(by, aggregates, local_exprs)

    def with_number(self, output_col: str, by: Sequence[str] = ()) -> "SortedRows":
        """Add a 1-based row number within each group. Without groups, the rows aren't shuffled again."""
        row_num = (
            F.row_number().over(Window.partitionBy(_SLICE, *by).orderBy(_INDEX))
            if by
            else F.col(_INDEX) + 1
        )
        return self._completed(
            by, {output_col: sum_before(F.lit(1))}, {output_col: row_num.cast("long")}
        )

    def _completed(
        self,
        by: Sequence[str],
        aggregates: dict[str, RunningAggregate],
        local_exprs: dict[str, Column],
    ) -> "SortedRows":
        """Merge each row's partition-local aggregates with the carry-over from its group's other partitions."""
        df = self.sliced.withColumns(local_exprs)
        if self.is_single_slice:
            merged_exprs = {
                name: agg.merge(F.col(name), F.lit(None))
                for name, agg in aggregates.items()
            }
            return replace(self, sliced=df.withColumns(merged_exprs))

        group_key = F.struct(*by).alias(_GROUP)
        totals_df = self.sliced.groupBy(_SLICE, group_key).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carries = {
            f"_carried_{name}": agg.aggregate(name).over(
                agg.frame(Window.partitionBy(_GROUP), _SLICE)
            )
            for name, agg in aggregates.items()
        }
        # Only a partition's first and last groups can span partitions, so at most two rows per partition remain.
        carry_df = (
            totals_df.withColumns(carries)
            .drop(*aggregates)
            .filter(any_of(F.isnotnull(name) for name in carries))
        )
        merged_exprs = {
            name: agg.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        joined_df = df.select("*", group_key).join(
            F.broadcast(carry_df), [_SLICE, _GROUP], "left"
        )
        return replace(
            self, sliced=joined_df.withColumns(merged_exprs).select(df.columns)
        )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `row_number() OVER (PARTITION BY by ORDER BY order_by)` as the bigint column `output_col`."""
    return SortedRows.of(df, [*by, *order_by]).with_number(output_col, by).rows


def rank_histogram(
    df: DataFrame,
    value_col: str,
    weight_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank a histogram with one row per group and value. Rank is 1 plus the weight of the group's greater values."""
    ranked = SortedRows.of(df, [*by, F.desc(value_col)]).with_running(
        by, **{output_col: sum_before(weight_col)}
    )
    return ranked.rows.withColumn(output_col, F.col(output_col) + 1)


def build_rank_lookup(
    df: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> Lookup:
    """Build a lookup of `rank() OVER (PARTITION BY by ORDER BY value_col DESC)`, keyed on `by` and `value_col`.

    Only distinct values are sorted, so ties add nothing to the cost of the sort.
    """
    counts_df = df.groupBy(*by, value_col).agg(F.count("*").alias("_n_rows"))
    return Lookup.of(
        rank_histogram(counts_df, value_col, "_n_rows", output_col, by).drop("_n_rows")
    )


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column | str], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `place`.

    Each task emits only its own top `n` rows per group, so large groups don't cause skew.
    """
    candidates_df = df if by else df.orderBy(*order_by).limit(n)
    row_num = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates_df.withColumn("place", row_num).filter(F.col("place") <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the row with the highest version. Null versions rank lowest.

    Spark reduces each task's rows to one per key before the shuffle, so hot keys don't cause skew.
    """
    window = Window.partitionBy(*key_cols).orderBy(
        *(F.desc_nulls_last(name) for name in version_cols)
    )
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )
