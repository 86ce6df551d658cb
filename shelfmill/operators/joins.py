"""Joins between a large DataFrame with potentially skewed keys and a table of unknown size."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfmill.functions.logic import all_of
from shelfmill.runtime import materialize_measured, get_shuffle_partitions

ROWS_PER_SALT = 100_000
_SAMPLED_ROWS_PER_SALT = 100
# Any key beyond this limit has under 0.1% of the rows. It is joined unsalted and split by adaptive query execution.
_MAX_SALTED_KEYS = 1_000
_ROW_OVERHEAD_BYTES = 16
# At 16 bits per key, the Bloom filter has a false positive rate of about 0.1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
# Cap the filter at 32 MB. Beyond 16 million keys, the false positive rate gradually rises.
_MAX_BLOCKS = 2**19


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a measured row count and size.

    Spark can only estimate the size of an aggregate, and shuffles the large side before the actual size is known.
    Measuring first lets a small table be broadcast without shuffling the large side, while a table over
    `spark.sql.autoBroadcastJoinThreshold` gets a salted shuffle join.
    """

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        return cls.parts(rows, whole=F.lit(True))["whole"]

    @classmethod
    def parts(cls, rows: DataFrame, **conditions: Column) -> dict[str, "Lookup"]:
        """Materialize `rows` once and return a separately measured lookup for each named condition."""
        row_bytes = sum(
            (_bytes(F.col(field.name), field.dataType) for field in rows.schema),
            _ROW_OVERHEAD_BYTES,
        )
        metric_exprs = {}
        for name, condition in conditions.items():
            metric_exprs |= {
                f"{name}_rows": F.count_if(condition),
                f"{name}_bytes": F.sum(F.when(condition, row_bytes)),
            }
        materialized, metrics = materialize_measured(rows, **metric_exprs)
        return {
            name: cls(
                materialized.filter(condition),
                metrics[f"{name}_rows"],
                metrics[f"{name}_bytes"] or 0,
            )
            for name, condition in conditions.items()
        }

    def renamed(self, **new_names: str) -> "Lookup":
        """Return the lookup with renamed columns, so it can be joined in another role."""
        return replace(self, rows=self.rows.withColumnsRenamed(new_names))

    def subset(self, condition: Column, *columns: str) -> "Lookup":
        """Filter rows and select columns. The original size is kept as an upper bound instead of being remeasured."""
        return replace(self, rows=self.rows.filter(condition).select(*columns))

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.n_bytes <= _get_broadcast_threshold(self.rows.sparkSession)

    def prefilter(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Drop unmatched rows ahead of a shuffle, without shuffling `rows`.

        For a large table only a Bloom filter is broadcast, so some unmatched rows remain. Matches are never dropped.
        """
        if self.is_small:
            return self.join(rows, on, "left_semi")
        return _apply_bloom_filter(
            rows, self.rows, on, min(self.n_rows // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        )

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Equivalent to `rows.join(self.rows, on, how)` for an inner, left, left_semi or left_anti join."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), list(on), how)
        # The hint stops Spark from broadcasting based on a size estimate that is known to be too low.
        table = self.rows.hint("merge")
        return (
            rows.join(table, list(on), how)
            if rows.isStreaming
            else salted_join(rows, table, on, how)
        )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, left_semi or left_anti join, salting hot keys to spread their rows across tasks.

    Hot keys are detected in a sample of `rows`. Their rows are divided among several salts, and the matching
    rows of `table` are replicated for each. Sampling only affects partitioning; the result is exact. Use this
    instead of a `Lookup` for a table that is known to grow with `rows`.
    """
    return _apply_salted_joins(rows, [(table, list(on))], how, rows_per_salt)


def star_join(
    rows: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join `rows` to `dimensions`, a mapping from join key to stored table.

    Spark knows the size of stored tables and broadcasts small ones without an extra job. Larger ones
    get salted joins, with all their hot keys detected in a single pass over `rows`.
    """
    threshold = _get_broadcast_threshold(rows.sparkSession)
    shuffle_keys = [
        key
        for key, table in dimensions.items()
        if not rows.isStreaming and _estimate_size_bytes(table) > threshold
    ]
    rows = _apply_salted_joins(
        rows, [(dimensions[key], [key]) for key in shuffle_keys], how, rows_per_salt
    )
    for key, table in dimensions.items():
        if key not in shuffle_keys:
            rows = rows.join(table, key, how)
    return rows


def join_lookups(
    rows: DataFrame, lookups: Mapping[str, Lookup], how: str = "left"
) -> DataFrame:
    """Like `star_join`, but for lookups. Chaining `Lookup.join` would recompute the earlier joins for every sample."""
    shuffle_keys = [
        key
        for key, lookup in lookups.items()
        if not rows.isStreaming and not lookup.is_small
    ]
    rows = _apply_salted_joins(
        rows,
        [(lookups[key].rows.hint("merge"), [key]) for key in shuffle_keys],
        how,
        ROWS_PER_SALT,
    )
    for key, lookup in lookups.items():
        if key not in shuffle_keys:
            rows = lookup.join(rows, [key], how)
    return rows


def null_safe_key(name: str, *columns: Column | str) -> dict[str, Column]:
    """Build a two-column join key that matches if and only if all `columns` match under null-safe equality.

    The key is a struct of the values, preceded by its hash because sorting on structs alone is slow.
    """
    values = F.struct(*columns)
    return {f"{name}_hash": F.xxhash64(values), name: values}


def _apply_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str], n_blocks: int
) -> DataFrame:
    """Keep the rows whose key may be in `table`. Each key in the table sets one bit in every word of one block."""
    key_hash = _key_hash(rows, table, on)
    block = F.pmod(F.xxhash64("_key_hash"), F.lit(n_blocks))
    bit_masks = {
        f"_word_{n}": F.expr(f"shiftleft(1L, int((_key_hash >> {6 * n}) & 63))")
        for n in range(_WORDS_PER_BLOCK)
    }
    bloom_filter = (
        table.select(key_hash.alias("_key_hash"))
        # Hashes are cheaper to shuffle than each task's sparse, partially aggregated blocks.
        .repartition(block)
        .groupBy(block.alias("_block"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in bit_masks.items()))
    )
    all_bits_set = all_of(
        F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()
    )
    hashed = rows.filter(all_of(map(F.isnotnull, on))).withColumn("_key_hash", key_hash)
    return hashed.join(
        F.broadcast(bloom_filter),
        (block == F.col("_block")) & all_bits_set,
        "left_semi",
    ).drop("_key_hash")


def _apply_salted_joins(
    rows: DataFrame,
    joins: Sequence[tuple[DataFrame, list[str]]],
    how: str,
    rows_per_salt: int,
) -> DataFrame:
    """Join each table to `rows`, salting hot keys. All keys are sampled up front, so sampling never reruns a join."""
    if not joins:
        return rows
    key_hashes = [_key_hash(rows, table, on) for table, on in joins]
    hot_keys, n_hot_keys = materialize_measured(
        _find_hot_keys(rows, key_hashes, rows_per_salt),
        **{
            f"join_{index}": F.count_if(F.col("_join") == index)
            for index in range(len(joins))
        },
    )
    for index, (table, on) in enumerate(joins):
        if n_hot_keys[f"join_{index}"]:
            join_hot_keys = hot_keys.filter(F.col("_join") == index).drop("_join")
            rows = _join_on_salts(
                rows, table, on, how, key_hashes[index], join_hot_keys
            )
        else:
            rows = rows.join(table, on, how)
    return rows


def _join_on_salts(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str,
    key_hash: Column,
    hot_keys: DataFrame,
) -> DataFrame:
    n_salts = F.least(
        F.coalesce("_n_salts", F.lit(1)),
        F.lit(get_shuffle_partitions(rows.sparkSession)),
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key_hash", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    # Salt by partition id: unlike a random number it is stable across task retries, and unlike a row hash
    # it also spreads duplicate rows.
    left = add_salt(rows, F.spark_partition_id() % n_salts)
    right = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _key_hash(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys after casting to their common types, so equal keys hash identically on both sides."""
    key_schema = rows.select(*on).union(table.select(*on)).schema
    return F.xxhash64(*(F.col(field.name).cast(field.dataType) for field in key_schema))


def _find_hot_keys(
    rows: DataFrame, key_hashes: Sequence[Column], rows_per_salt: int
) -> DataFrame:
    """Sample `rows` and return _join, _key_hash and _n_salts for the keys that need more than one salt."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    return (
        rows.select(F.array(*key_hashes).alias("_key_hashes"))
        .sample(fraction, seed=0)
        .select(F.posexplode("_key_hashes").alias("_join", "_key_hash"))
        .groupBy("_join", "_key_hash")
        .agg(F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("_n_salts"))
        .filter(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"))
        .limit(_MAX_SALTED_KEYS * len(key_hashes))
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    """Return the size estimate Spark uses to choose a broadcast join. For a stored table it comes from the files."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value within a row, in bytes."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        return F.coalesce(
            F.aggregate(
                value, slot_bytes, lambda acc, x: acc + _bytes(x, data_type.elementType)
            ),
            slot_bytes,
        )
    if isinstance(data_type, MapType):
        return _bytes(value.cast("string"), StringType())
    return slot_bytes


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("kmgtp".index(prefix) + 1 if prefix else 0)
