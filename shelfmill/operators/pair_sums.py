"""Distributed two-sum: find the target amounts that are the sum of two values, and count the matching pairs.

The distinct values and distinct amounts are each sorted and split into blocks by row count, regardless of value
range. Spark joins each block of amounts to only those pairs of value blocks whose sum range overlaps it, and a
task looks up each value's complement in the other block. The cost is about half the distinct values times the
distinct amounts, independent of the number of items or requests, and pairs are never materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.joins import Lookup
from shelfmill.operators.ordering import SortedRows
from shelfmill.operators.reshaping import array_literal
from shelfmill.runtime import get_shuffle_partitions

# The block size grows to stay within this many value blocks, which keeps the list of block bounds small.
_MAX_BLOCKS = 1024
_AMOUNTS_PER_BLOCK = 512
_LOOKUP_BATCH_SIZE = 2**18
# Wide enough for the sum of any two 64-bit values.
_SUM_TYPE = "decimal(20,0)"


class PairSums:
    """A two-sum index over pairs of distinct items, built from a histogram of (integer value, item count) rows."""

    def __init__(self, histogram_df: DataFrame, block_size: int = 4096):
        sorted_counts = SortedRows.of(histogram_df.toDF("value", "n"), ["value"])
        self._block_size = max(block_size, sorted_counts.n_rows // _MAX_BLOCKS + 1)
        self._blocks = Lookup.of(_split_into_blocks(sorted_counts, self._block_size))
        bounds_df = self._blocks.rows.selectExpr(
            "entries[0].value AS least", "element_at(entries, -1).value AS greatest"
        )
        self._ends = [row.asDict() for row in sorted(bounds_df.collect())]

    def reaching(self, amounts_df: DataFrame) -> DataFrame:
        """Return amount, n_pairs and low_value for each distinct amount that is the sum of some pair.

        n_pairs counts unordered pairs, and low_value is the smallest value in any of them.
        """
        targets = SortedRows.of(
            amounts_df.toDF("amount").dropna().distinct(), ["amount"]
        )
        high_blocks_sql = """filter(sequence(low, size(ends) - 1), high ->
            ends[low].least + ends[high].least <= element_at(amounts, -1)
            AND ends[low].greatest + ends[high].greatest >= amounts[0])"""
        tiles_df = (
            _split_into_blocks(targets, min(self._block_size, _AMOUNTS_PER_BLOCK))
            .select("block", F.col("entries.amount").alias("amounts"))
            .withColumn(
                "low", F.explode(array_literal(list(range(len(self._ends))), "int"))
            )
            .repartition(
                get_shuffle_partitions(amounts_df.sparkSession), "block", "low"
            )
            .withColumn(
                "ends",
                array_literal(
                    self._ends, f"struct<least: {_SUM_TYPE}, greatest: {_SUM_TYPE}>"
                ),
            )
            .select("amounts", "low", F.explode(F.expr(high_blocks_sql)).alias("high"))
        )
        for side in ("low", "high"):
            tiles_df = self._blocks.renamed(block=side, entries=f"{side}s").join(
                tiles_df, [side], "inner"
            )
        matches_df = tiles_df.mapInArrow(
            _match_tiles, "amount long, n_pairs long, low_value long"
        )
        return matches_df.groupBy("amount").agg(
            F.sum("n_pairs").alias("n_pairs"), F.min("low_value").alias("low_value")
        )


def _split_into_blocks(sorted_rows: SortedRows, size: int) -> DataFrame:
    """Collect every `size` consecutive rows into an `entries` array, with a 0-based `block` number."""
    entries = F.sort_array(F.collect_list(F.struct(*sorted_rows.rows.columns))).alias(
        "entries"
    )
    return (
        sorted_rows.with_number("place")
        .rows.groupBy(F.expr(f"int((place - 1) div {size}) AS block"))
        .agg(entries)
    )


def _match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch.to_struct_array():
            yield from _match_tile(tile)


def _match_tile(tile: pa.StructScalar) -> Iterator[pa.RecordBatch]:
    """Count the pairs from the tile's low and high value blocks that sum to each of its target amounts."""
    (lows, low_counts), (highs, high_counts) = (
        (column.to_numpy().astype(np.int64) for column in tile[side].values.flatten())
        for side in ("lows", "highs")
    )
    targets = tile["amounts"].values.to_numpy().astype(np.int64)
    high_index = pd.Index(highs)
    targets = targets[
        (targets >= int(lows[0]) + int(highs[0]))
        & (targets <= int(lows[-1]) + int(highs[-1]))
    ]
    # Python integers are slow but can't overflow, so a count beyond 64 bits raises instead of silently wrapping.
    count_dtype = (
        np.int64 if int(low_counts.max()) * int(high_counts.sum()) < 2**63 else object
    )
    # Complements that aren't in the block get index -1, which selects the trailing zero.
    padded_counts = np.append(high_counts, 0)

    chunk_size = _LOOKUP_BATCH_SIZE // len(lows) + 1
    for amounts in np.split(targets, range(chunk_size, len(targets), chunk_size)):
        halves = amounts // 2
        # A low value must be less than its complement. This also excludes false matches from subtraction overflow.
        candidates = lows[: np.searchsorted(lows, halves.max(initial=lows[0]), "right")]
        complements = amounts[:, None] - candidates
        match_counts = padded_counts[
            high_index.get_indexer(complements.ravel())
        ].reshape(complements.shape)
        match_counts *= (candidates <= halves[:, None]) & (candidates < complements)
        allows_equal_pair = (amounts % 2 == 0) & (tile["low"] == tile["high"])
        n_halves = (
            padded_counts[high_index.get_indexer(halves)] * allows_equal_pair
        ).astype(count_dtype)
        n_pairs = (
            match_counts @ low_counts[: len(candidates)].astype(count_dtype)
            + n_halves * (n_halves - 1) // 2
        )
        min_values = np.where(
            match_counts.any(axis=1),
            candidates[(match_counts > 0).argmax(axis=1)],
            halves,
        )
        result = pa.record_batch(
            {
                "amount": amounts,
                "n_pairs": n_pairs.astype(np.int64),
                "low_value": min_values,
            }
        )
        yield result.filter(n_pairs > 0)
