"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and tries.

1. Documents are converted to globally ordered token sets, and identical sets are deduplicated (`shingle_sets`).
2. Two similar sets must share a prefix token. Each prefix token selects one of its sets as a pivot (the `home`
   column), which serves as the blocking key. A set is therefore replicated to a few blocks, not once per token.
3. Blocks are split into parts of bounded size. Each task loads a tile of one or two parts into a trie and
   self-joins it (`set_trie`).

When computing connected components, edges within a known component are redundant. Each part is first self-joined
together with its pivot. Only sets that remain unconnected to the pivot are then compared with the other parts. A
very large group of near-duplicates therefore takes linear time, and no edge between components is missed.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfmill.llm.corpus import Corpus
from shelfmill.llm.set_trie import SetTrie
from shelfmill.llm.shingle_sets import ShingleSets
from shelfmill.operators.components import connected_components
from shelfmill.operators.joins import Lookup, salted_join
from shelfmill.runtime import materialize, materialize_measured, get_shuffle_partitions

_TOKENS_PER_PART = 2**18
_SETS_PER_PART = 512
_TILE_KEY = ("home", "low", "high")


def find_near_duplicate_groups(
    corpus: Corpus, threshold: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document becomes the set of its shingles
    of `shingle_size` words, or a single shingle if it has fewer words. Two documents share an edge if the Jaccard
    similarity of their sets is at least `threshold`, and component_id is the smallest doc_id in the connected
    component. Texts are never truncated. A null, empty or blank text has no shingles and no edges, and an empty
    corpus returns no rows. See `Corpus` for null ids, duplicate rows and other columns.
    """
    ratio = _validate_params(threshold, shingle_size)
    shingle_sets = ShingleSets.of(corpus, shingle_size, ratio)
    components = connected_components(_find_spanning_edges(shingle_sets.sets, ratio))
    min_ids = Lookup.of(
        components.rows.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    id_map = Lookup.of(
        min_ids.join(components.rows, ["component"], "inner").drop("component")
    ).renamed(node="set_id")
    return id_map.join(shingle_sets.members, ["set_id"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "set_id").alias("component_id"),
    )


def drop_near_duplicates(
    corpus: Corpus, threshold: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Return the row with the smallest id in each group from `find_near_duplicate_groups`, unchanged."""
    groups_df = find_near_duplicate_groups(corpus, threshold, shingle_size)
    return corpus.without(groups_df.filter(F.col("doc_id") != F.col("component_id")))


def find_similar_pairs(
    corpus: Corpus, threshold: float = 0.75, shingle_size: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Find every edge in the similarity graph underlying `find_near_duplicate_groups`.

    Return two DataFrames: set_id, other_id (the larger id) and jaccard for edges between distinct sets, and doc_id,
    n_shingles and set_id for every document. The edge count can be quadratic in the size of a near-duplicate group.
    """
    ratio = _validate_params(threshold, shingle_size)
    shingle_sets = ShingleSets.of(corpus, shingle_size, ratio)
    blocks_df = _blocks(shingle_sets.sets, ratio).withColumns(
        {"leader": F.col("set_id"), "is_settled": F.lit(False)}
    )
    edges_df = _group_sets_by_tile(
        _assign_paired_tiles(blocks_df), shingle_sets.sets
    ).applyInArrow(
        lambda tile: _find_tile_edges(tile, ratio),
        "set_id long, other_id long, jaccard double",
    )
    return edges_df.distinct(), shingle_sets.members


def _validate_params(threshold: float, shingle_size: int) -> Fraction:
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _blocks(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to blocks so that any two similar sets share a block. Return home, set_id and weight."""

    def prefix_length(overlap_ratio: Fraction) -> Column:
        min_overlap = F.expr(
            f"(size * {overlap_ratio.numerator} - 1) div {overlap_ratio.denominator} + 1"
        )
        return (F.size("tokens") - min_overlap + 1).cast("int")

    prefixes_df = sets_df.select(
        "set_id",
        F.greatest(F.size("tokens"), F.lit(_TOKENS_PER_PART // _SETS_PER_PART)).alias(
            "weight"
        ),
        (F.size("tokens") / F.col("size")).alias("centrality"),
        # The smaller set in a pair needs a higher overlap ratio, so its first shared token lies in a shorter prefix.
        prefix_length(2 * threshold / (1 + threshold)).alias("short_length"),
        F.posexplode(F.slice("tokens", 1, prefix_length(threshold))).alias(
            "place", "token"
        ),
    )
    pivots_df = (
        prefixes_df.groupBy("token")
        .agg(
            F.max_by("set_id", F.struct("centrality", "set_id")).alias("home"),
            (
                (F.count("*") > 1) & F.bool_or(F.col("place") < F.col("short_length"))
            ).alias("may_link"),
        )
        .filter("may_link")
    )
    blocks_df = salted_join(
        prefixes_df.select("token", "set_id", "weight"),
        pivots_df.hint("merge"),
        ["token"],
        "inner",
    )
    return materialize(blocks_df.select("home", "set_id", "weight").distinct())


def _find_spanning_edges(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a sparse (set_id, leader) edge list with the same connected components as the full similarity graph."""

    def find_local_components(tiles_df: DataFrame) -> DataFrame:
        return _group_sets_by_tile(tiles_df, sets_df).applyInArrow(
            lambda tile: _find_tile_components(tile, threshold),
            "home long, set_id long, weight int, n_parts long, leader long",
        )

    is_connected = F.col("leader") == F.col("home")
    is_split = F.col("n_parts") > 1
    first_pass_df, metrics = materialize_measured(
        find_local_components(_assign_single_tiles(_blocks(sets_df, threshold))),
        n_unsettled=F.count_if(is_split & ~is_connected),
    )
    edges_df = first_pass_df
    if metrics["n_unsettled"]:
        split_blocks_df = (
            first_pass_df.filter(is_split)
            .withColumn("is_settled", is_connected)
            .drop("n_parts")
        )
        edges_df = edges_df.union(
            find_local_components(_assign_paired_tiles(split_blocks_df))
        )
    return edges_df.select("set_id", "leader")


def _n_parts(condition: Column) -> Column:
    """Return the number of parts needed for the block members that satisfy `condition`."""
    total_weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
    return F.least(F.ceil(total_weight / _TOKENS_PER_PART), F.count_if(condition))


def _assign_single_tiles(blocks_df: DataFrame) -> DataFrame:
    """Hash each set to one part of its block, and replicate the pivot to every part."""
    part_counts = Lookup.of(
        blocks_df.groupBy("home")
        .agg(_n_parts(F.lit(True)).alias("n_parts"))
        .filter("n_parts > 1")
    )
    part_id = F.pmod(F.xxhash64("set_id"), "n_parts")
    pivot_parts = F.when(
        F.col("set_id") == F.col("home"), F.sequence(F.lit(0), F.col("n_parts") - 1)
    )
    return (
        part_counts.join(blocks_df, ["home"])
        .fillna({"n_parts": 1})
        .withColumn("low", F.explode(pivot_parts.otherwise(F.array(part_id))))
        .withColumns({"high": F.col("low"), "leader": F.col("set_id")})
    )


def _assign_paired_tiles(blocks_df: DataFrame) -> DataFrame:
    """Split blocks into parts, sets unconnected to the pivot first, and pair each unconnected part with every part."""
    is_connected = F.col("is_settled")
    n_open = F.col("n_open")
    set_hash = F.xxhash64("set_id")
    counts_df = blocks_df.groupBy("home").agg(
        _n_parts(~is_connected).alias("n_open"),
        _n_parts(is_connected).alias("n_closed"),
    )
    part_id = F.when(is_connected, n_open + F.pmod(set_hash, "n_closed")).otherwise(
        F.pmod(set_hash, n_open)
    )
    n_paired_parts = F.when(is_connected, n_open).otherwise(F.col("n_parts"))
    return (
        Lookup.of(counts_df.filter(n_open > 0))
        .join(blocks_df, ["home"], "inner")
        .withColumn("n_parts", n_open + F.col("n_closed"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_parts - 1)))
        .withColumns(
            {"low": F.least(part_id, "met"), "high": F.greatest(part_id, "met")}
        )
    )


def _group_sets_by_tile(tiles_df: DataFrame, sets_df: DataFrame) -> GroupedData:
    members_df = tiles_df.select(*_TILE_KEY, "set_id", "weight", "n_parts", "leader")
    joined_df = salted_join(members_df, sets_df.hint("merge"), ["set_id"], "inner")
    return joined_df.repartition(
        get_shuffle_partitions(sets_df.sparkSession), *_TILE_KEY
    ).groupBy(*_TILE_KEY)


def _build_trie(tile: pa.Table) -> SetTrie:
    tokens = tile["tokens"].combine_chunks()
    return SetTrie(
        tokens.flatten().to_numpy(),
        tokens.value_lengths().to_numpy(),
        tile["size"].to_numpy(),
    )


def _find_tile_components(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Assign one leader to each connected component in the tile, using the pivot if it is in the component."""
    pivot = tile["home"][0].as_py()
    leaders = tile["leader"].to_numpy().copy()
    for set_index, match_indices, _ in _build_trie(tile).similar(threshold, leaders):
        merged = np.append(leaders[match_indices], leaders[set_index])
        leaders[np.isin(leaders, merged, kind="sort")] = (
            pivot if pivot in merged else merged.min()
        )
    return tile.select(["home", "set_id", "weight", "n_parts"]).append_column(
        "leader", [leaders]
    )


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    edges = [
        np.broadcast_arrays(*matches)
        for matches in _build_trie(tile).similar(threshold, ids)
    ]
    left, right, overlaps = np.hstack([np.zeros((3, 0), np.int64), *edges])
    return pa.table(
        {
            "set_id": np.minimum(ids[left], ids[right]),
            "other_id": np.maximum(ids[left], ids[right]),
            "jaccard": overlaps / (sizes[left] + sizes[right] - overlaps),
        }
    )
