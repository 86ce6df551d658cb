"""Range joins on integer values, implemented as equi-joins.

Values are binned into grid cells of several sizes, each a power of two. A value falls in one cell of each
size, and a range is tiled exactly by a few cells, large in the middle and small at the ends. A value is in a
range if and only if they share a cell, and they never share more than one. Joining on the cell therefore yields
each match exactly once with no false positives, whether ranges are narrow, wide or unbounded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.joins import Lookup
from shelfmill.operators.ordering import SortedRows, max_before, sum_before
from shelfmill.runtime import run_concurrently

_CELL_KEY = ["_shift", "_cell"]


@dataclass(frozen=True)
class _HierarchicalGrid:
    """A grid over the values from `least` to `greatest`, whose cell size grows by a factor of 2**`step` per level."""

    least: int
    greatest: int
    step: int

    @property
    def shifts(self) -> list[int]:
        return list(
            range(0, min((self.greatest - self.least + 1).bit_length(), 63), self.step)
        )

    def holding(self, points: DataFrame, value_col: str) -> DataFrame:
        """Explode each point into one row per cell that contains it."""
        points_by_level = points.withColumn("_shift", F.explode(F.lit(self.shifts)))
        return points_by_level.withColumn(
            "_cell",
            F.call_function(
                "shiftright", F.col(value_col).cast("long"), F.col("_shift")
            ),
        )

    def tiling(self, ranges: DataFrame, low_col: str, high_col: str) -> DataFrame:
        """Explode each range into one row per cell that it fully contains without containing the parent cell."""
        lower = F.greatest(F.col(low_col), F.lit(self.least)).cast("long")
        upper = F.least(F.col(high_col), F.lit(self.greatest)).cast("long")
        shift, parent = F.col("_shift"), F.col("_parent")

        def is_within_range(cell: Column, bits: Column) -> Column:
            start = F.call_function("shiftleft", cell, bits)
            width_mask = F.bitwise_not(
                F.call_function("shiftleft", F.lit(-1).cast("long"), bits)
            )
            return (start >= lower) & (start.bitwiseOR(width_mask) <= upper)

        # A parent cell that only partly overlaps the range must contain one of its two bounds.
        parents = F.array(
            *(
                F.call_function("shiftright", bound, shift + self.step)
                for bound in (lower, upper)
            )
        )
        first_child = F.shiftleft(parent, self.step)
        return (
            ranges.filter(lower <= upper)
            .withColumn("_shift", F.explode(F.lit(self.shifts)))
            .withColumn("_parent", F.explode(F.array_distinct(parents)))
            .filter(
                ~is_within_range(parent, shift + self.step) | (shift == self.shifts[-1])
            )
            .withColumn(
                "_cell",
                F.explode(F.sequence(first_child, first_child + (2**self.step - 1))),
            )
            .filter(is_within_range(F.col("_cell"), shift))
            .drop("_parent")
        )


def get_value_range(points: DataFrame, value_col: str) -> tuple[int, int]:
    """Return the minimum and maximum of `value_col`, or (0, 0) if there are no values."""
    min_value, max_value = points.agg(F.min(value_col), F.max(value_col)).first()
    return min_value or 0, max_value or 0


def range_join(
    points: DataFrame,
    value_col: str,
    ranges: DataFrame,
    low_col: str,
    high_col: str,
    value_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Inner join points to ranges on `low_col <= value_col <= high_col`. A null bound is treated as unbounded.

    Pass a `value_range` that covers all values to avoid an extra scan of `points`.
    """
    grid = _HierarchicalGrid(
        *(value_range or get_value_range(points, value_col)), step=3
    )
    tiles = Lookup.of(grid.tiling(ranges, low_col, high_col))
    return tiles.join(grid.holding(points, value_col), _CELL_KEY, "inner").drop(
        *_CELL_KEY
    )


def summarise_ranges(
    points: DataFrame,
    value_col: str,
    category_col: str,
    ranges: DataFrame,
    low_col: str,
    high_col: str,
) -> DataFrame:
    """Aggregate the points in each distinct range without joining individual points to ranges.

    Returns `low_col`, `high_col`, n_points, n_kinds (distinct non-null categories), and the least, greatest and mean
    value. Ranges with no points or a null bound are omitted.

    Counts, sums, minima and maxima can be merged across a range's cells. Distinct counts can't, so a category is
    counted at its first point in the range: the one whose previous point in that category is below `low_col`.
    Within a cell, this is a running count ordered by those previous values.
    """
    counts = (
        points.filter(F.isnotnull(value_col))
        .groupBy(category_col, value_col)
        .agg(F.count("*").alias("n_points"))
    )
    with_previous = (
        SortedRows.of(counts, [category_col, value_col])
        .with_running([category_col], _mark=max_before(value_col))
        .rows
    )
    grid = _HierarchicalGrid(*get_value_range(with_previous, value_col), step=1)
    binned = grid.holding(with_previous, value_col)

    cell_stats = binned.groupBy(_CELL_KEY).agg(
        F.sum("n_points").alias("n_points"),
        F.sum(F.col(value_col).cast("double") * F.col("n_points")).alias("total"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )
    category_counts = binned.groupBy(*_CELL_KEY, "_mark").agg(
        F.count(category_col).alias("_n_kinds")
    )
    tiles = grid.tiling(
        ranges.select(low_col, high_col).dropna().distinct(), low_col, high_col
    ).withColumn("_mark", F.col(low_col))
    # Nulls sort first: a category's first point precedes every tile, and a tile precedes points with the same `_mark`.
    sort_cols = [*_CELL_KEY, "_mark", "_n_kinds", high_col]
    stats_lookup, sorted_rows = run_concurrently(
        points.sparkSession,
        lambda: Lookup.of(cell_stats),
        lambda: SortedRows.of(
            category_counts.unionByName(tiles, allowMissingColumns=True), sort_cols
        ),
    )
    tile_counts = sorted_rows.with_running(
        _CELL_KEY, n_kinds=sum_before("_n_kinds")
    ).rows.filter(F.isnotnull(low_col))
    return (
        stats_lookup.join(tile_counts, _CELL_KEY, "inner")
        .groupBy(low_col, high_col)
        .agg(
            F.sum("n_points").alias("n_points"),
            F.sum("n_kinds").alias("n_kinds"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            (F.sum("total") / F.sum("n_points")).alias("mean"),
        )
    )
