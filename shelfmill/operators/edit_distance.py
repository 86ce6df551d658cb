"""Exact similarity joins of two large text sets on a small edit distance, without a cross join.

If a target is split into k + 1 segments, k edits leave at least one intact and near its original position (Li,
Deng, Wang and Feng, "Pass-Join", VLDB 2011). Texts that share such a segment form a block, and only texts within
a block are compared. A common segment, such as a series name, produces an oversized block. In that case the
shared segment is removed and the remainder is split again, until every block is small. Long remainders are
split where the texts differ, so that boilerplate is removed in a single iteration.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmill.operators.joins import Lookup
from shelfmill.operators.reshaping import with_column_computed_once
from shelfmill.runtime import (
    run_concurrently,
    materialize_measured,
    get_shuffle_partitions,
)

# Split a block further when comparing costs more per member than splitting would, or it exceeds the size limit.
COMPARISONS_PER_MEMBER = 25
_MAX_BLOCK_MEMBERS = 20_000
# Up to this segment length, uniform splits exhaust a text so quickly that optimizing them isn't worth the cost.
_SHORT_SEGMENT = 10
# Give every position a small weight, so that texts that match at all positions are split uniformly.
_MIN_DIVERSITY = 1e-6


def find_nearest_matches(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int,
    comparisons_per_member: int = COMPARISONS_PER_MEMBER,
) -> DataFrame:
    """Return probe, target and distance for each probe's nearest target within `max_distance` edits.

    Both inputs must be a single column of distinct texts. Ties go to the first target in code-point order, and
    unmatched probes are omitted.
    """
    pairs = _find_close_pairs(
        probes, targets, max_distance, comparisons_per_member, F.lit(True)
    )
    return (
        pairs.groupBy("probe")
        .agg(F.min(F.struct("distance", "target")).alias("best"))
        .select("probe", "best.*")
    )


def find_one_edit_edges(
    texts: DataFrame, comparisons_per_member: int = COMPARISONS_PER_MEMBER
) -> DataFrame:
    """Return a subset of the text pairs at edit distance 1 that preserves the connected components."""
    # Each edge can be found in both directions. Deduplicate by keeping the one from the longer or later text.
    is_canonical = F.struct(F.length("probe"), "probe") > F.struct(
        F.length("target"), F.col("target").alias("probe")
    )
    pair_filter = is_canonical | (
        F.col("is_stand_in") & (F.col("probe") != F.col("target"))
    )
    return _find_close_pairs(
        texts, texts, 1, comparisons_per_member, pair_filter
    ).select("probe", "target")


def _find_close_pairs(
    probes: DataFrame,
    targets: DataFrame,
    k: int,
    comparisons_per_member: int,
    wanted: Column,
) -> DataFrame:
    """Return pairs within k edits, possibly duplicated. A target is pruned only for an equally close, earlier one."""
    spark = probes.sparkSession
    probes, targets = _block_by_length(
        probes, extras=range(-k, k + 1)
    ), _block_by_length(targets, extras=[0])

    final_probes, final_targets = [], []
    while True:
        probes, targets = _split_into_sub_blocks(
            probes, k, _segment_shifts(k)
        ), _split_into_sub_blocks(targets, k, F.lit([0]))
        # An empty segment means that every remaining character is edited. All targets in that block are
        # then equidistant, so keep only the first as their representative.
        representatives = (
            targets.filter("is_stand_in")
            .groupBy("block", "taken", "is_stand_in")
            .agg(F.min("text").alias("text"))
        )
        targets = targets.filter(~F.col("is_stand_in"))

        oversized = _find_oversized_blocks(probes, targets, comparisons_per_member)
        if oversized.n_rows == 0:
            final_probes.append(probes)
            final_targets += [representatives, targets]
            break
        final_probes.append(oversized.join(probes, ["block"], "left_anti"))
        final_targets += [
            representatives,
            oversized.join(targets, ["block"], "left_anti"),
        ]
        probes, targets = _ready_to_cut(
            *(oversized.join(df, ["block"], "left_semi") for df in (probes, targets)), k
        )

    left = reduce(
        DataFrame.union, (df.select("block", "text") for df in final_probes)
    ).toDF("block", "probe")
    right = reduce(
        DataFrame.union,
        (df.select("block", "text", "is_stand_in") for df in final_targets),
    )
    right = right.withColumnRenamed("text", "target")
    candidates = (
        left.repartition(get_shuffle_partitions(spark), "block")
        .join(right.hint("merge"), "block")
        .filter(wanted)
    )
    pairs = with_column_computed_once(
        candidates.select("probe", "target"),
        "distance",
        F.levenshtein("probe", "target", k),
    )
    return pairs.filter(F.col("distance") >= 0)


def _block_by_length(texts: DataFrame, extras: Sequence[int]) -> DataFrame:
    """Assign each text to one block per candidate target `length`: its own length minus each offset in `extras`."""
    return (
        texts.toDF("text")
        .withColumn("extra", F.explode(F.lit(list(extras))))
        .select(
            "text",
            F.col("text").alias("rest"),
            (F.length("text") - F.col("extra")).alias("length"),
        )
        .filter(F.col("length") >= 0)
        .withColumns(
            {
                "block": F.col("length").cast("long"),
                "taken": F.lit(""),
                "cuts": _uniform_split_points(),
            }
        )
    )


def _uniform_split_points() -> Column:
    return F.lit(None).cast("array<int>")


def _segment_shifts(k: int) -> Column:
    """Return the offsets from its original position at which a target's segment may appear in a probe.

    At least one intact segment has no more edits than segments before it, and likewise after it. The other
    feasible offsets are needed only for targets short enough to have empty segments.
    """
    length_diff = F.length("rest") - F.col("length")
    n_before = F.col("segment")
    n_after = k - F.col("segment")
    required_shifts = F.sequence(
        F.greatest(-n_before, length_diff - n_after),
        F.least(n_before, length_diff + n_after),
    )
    feasible_shifts = F.sequence(
        -F.shiftright(k - length_diff, 1), F.shiftright(k + length_diff, 1)
    )
    return F.when(F.col("length") > k, required_shifts).otherwise(feasible_shifts)


def _split_into_sub_blocks(texts: DataFrame, k: int, shifts: Column) -> DataFrame:
    """Assign each text to one sub-block per segment and shift, removing that segment from its `rest` column."""
    length = F.col("length")

    def get_segment_start(segment: Column) -> Column:
        split_point = F.least(F.get("cuts", segment), length - (k + 1 - segment))
        return F.when(
            F.isnull("cuts"), F.floor(length * segment / (k + 1)).cast("int")
        ).otherwise(split_point)

    start = get_segment_start(F.col("segment"))
    end = get_segment_start(F.col("segment") + 1)
    position = F.col("start") + F.col("shift")
    size = F.col("size")
    segment_text = F.substring("rest", position + 1, size)
    return (
        texts.withColumn("segment", F.explode(F.lit(list(range(k + 1)))))
        .withColumns({"start": start, "size": end - start})
        .withColumn("shift", F.explode(shifts))
        .filter((position >= 0) & (position + size <= F.length("rest")))
        .select(
            "text",
            F.xxhash64("block", "segment", segment_text).alias("block"),
            F.concat("taken", segment_text).alias("taken"),
            F.overlay("rest", F.lit(""), position + 1, size).alias("rest"),
            (length - size).alias("length"),
            (size == 0).alias("is_stand_in"),
        )
    )


def _find_oversized_blocks(
    probes: DataFrame, targets: DataFrame, comparisons_per_member: int
) -> Lookup:
    members = probes.select("block", F.lit(True).alias("is_probe")).union(
        targets.select("block", F.lit(False))
    )
    n_probes = F.count_if("is_probe")
    n_targets = F.count_if(~F.col("is_probe"))
    n_members = n_probes + n_targets
    n_comparisons = n_probes.cast("double") * n_targets
    exceeds_size_limit = (n_comparisons > 0) & (n_members > _MAX_BLOCK_MEMBERS)
    is_oversized = (
        n_comparisons > comparisons_per_member * n_members
    ) | exceeds_size_limit
    return Lookup.of(
        members.groupBy("block")
        .agg(is_oversized.alias("crowded"))
        .filter("crowded")
        .select("block")
    )


def _ready_to_cut(probes: DataFrame, targets: DataFrame, k: int) -> list[DataFrame]:
    """Deduplicate the members of oversized blocks, truncate their lineage and add the next split points as `cuts`."""
    is_long = F.col("length") > _SHORT_SEGMENT * (k + 1)
    jobs = (
        partial(materialize_measured, df.distinct(), n_long=F.count_if(is_long))
        for df in (probes, targets)
    )
    (probes, _), (targets, metrics) = run_concurrently(probes.sparkSession, *jobs)
    if metrics["n_long"] == 0:
        return [
            df.withColumn("cuts", _uniform_split_points()) for df in (probes, targets)
        ]
    split_points = _choose_split_points(probes.union(targets).filter(is_long), k)
    return [split_points.join(df, ["block"]) for df in (probes, targets)]


def _choose_split_points(texts: DataFrame, k: int) -> Lookup:
    """Return, per block, the start positions of k + 1 non-empty segments with equal shares of character diversity.

    The less likely two texts of equal length are to have the same character at a position, the higher its weight.
    """
    characters = texts.select(
        "block", F.length("rest").alias("size"), F.posexplode(F.split("rest", ""))
    )
    n_texts = F.sum("count")
    n_matching_pairs = F.sum(F.pow("count", 2))
    diversity = n_texts * (F.log(F.pow(n_texts, 2) / n_matching_pairs) + _MIN_DIVERSITY)
    weights = (
        characters.groupBy(characters.columns)
        .count()
        .groupBy("block", "size", "pos")
        .agg(diversity.alias("weight"))
    )

    # Each block has only a few rows per character position, which bounds the window partition size.
    block_window = Window.partitionBy("block")
    cumulative_shares = weights.withColumn(
        "share",
        F.sum("weight").over(block_window.orderBy("pos"))
        / F.sum("weight").over(block_window),
    )
    split_points = [F.lit(0)]
    for segment in range(1, k + 1):
        last_position = F.min(F.when(F.col("share") >= segment / (k + 1), F.col("pos")))
        split_points.append(F.greatest(last_position, split_points[-1]) + 1)
    return Lookup.of(
        cumulative_shares.groupBy("block").agg(F.array(*split_points).alias("cuts"))
    )
