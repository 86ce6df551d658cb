"""Detect short benchmark items in long documents using MinHash containment search over size partitions.

An item has very low Jaccard similarity with a long document that contains it, so a fixed-length signature would miss
it. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), documents and items are partitioned by size, and the
search is tuned for each pair of partitions based on their bounds.

A signature consists of a set's smallest shingle hashes. Consider the minimum hash shared by an item and a document
that contains it. It is guaranteed to be in the item's signature, which omits fewer shingles than the required overlap.
The document's signature is sized to miss this hash with probability at most `miss_rate`. Candidate pairs with
overlapping signatures are then verified against the actual shingles. Only column expressions and joins are used.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.llm.corpus import MAX_BROADCAST_ROWS, Corpus, broadcast_if_small
from shelfmill.operators.joins import Lookup, salted_join
from shelfmill.runtime import materialize_measured

_PARTITIONS_PER_DOUBLING = 4


def find_contamination(
    corpus: Corpus,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Return doc_id, item_id, n_shared, n_shingles and containment for each benchmark item found in a document.

    `benchmark` has item_id and text columns. A document contains an item if it includes at least a `threshold`
    fraction of the item's `n_shingles` distinct shingles, each `shingle_words` words long. Words are lowercase
    alphanumeric tokens, so matching ignores case, spacing and punctuation. A `miss_rate` of 0 makes the search exact.

    A text shorter than `shingle_words` forms a single shingle, so such an item only matches a document with exactly
    those words. Null and empty texts match nothing, and documents are never truncated. Duplicate benchmark rows count
    once, but items with a null or shared item_id are all searched for. If either input is empty, so is the result.
    See `Corpus` for how null ids, duplicate rows and extra columns in the documents are handled.
    """
    if not 0 < threshold <= 1 or not 0 <= miss_rate < 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be in (0, 1], miss_rate in [0, 1), and shingle_words at least 1"
        )
    items = Lookup.of(
        _prepare_benchmark_items(
            benchmark, Fraction(threshold).limit_denominator(10**6), shingle_words
        )
    )
    candidates_df = broadcast_if_small(
        _find_candidate_pairs(corpus, items.rows, shingle_words, miss_rate)
    )

    pairs_df = items.join(
        corpus.texts().join(candidates_df, "doc_id"), ["item"], "inner"
    ).withColumn("words", _words())
    n_shared = F.size(
        F.array_intersect(_build_shingles(shingle_words), "shingles")
    ).cast("long")
    # Exploding the count blocks filter pushdown, which would otherwise shingle each document a second time.
    overlap_df = pairs_df.select(
        "doc_id",
        "item_id",
        "needed",
        "n_shingles",
        F.explode(F.array(n_shared)).alias("n_shared"),
    )
    return overlap_df.filter(F.col("n_shared") >= F.col("needed")).select(
        "doc_id",
        "item_id",
        "n_shared",
        "n_shingles",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
    )


def drop_contaminated(
    corpus: Corpus, benchmark: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Drop documents flagged by `find_contamination` and return the remaining rows unchanged."""
    return corpus.joined(
        broadcast_if_small(
            find_contamination(corpus, benchmark, threshold).select("doc_id")
        ),
        "left_anti",
    )


def signature_length(
    document_size: Column, required_overlap: Column, miss_rate: float
) -> Column:
    """Compute the document signature length for items that require `required_overlap` shared shingles.

    The length is constant within a pair of size partitions, and is based on the largest document and smallest item.
    """
    steps = _PARTITIONS_PER_DOUBLING
    max_doc_size = F.greatest(
        document_size, F.floor(F.pow(2, F.ceil(steps * F.log2(document_size)) / steps))
    )
    min_overlap = F.least(
        required_overlap,
        F.ceil(F.pow(2, F.floor(steps * F.log2(required_overlap)) / steps)),
    )
    # Each shared shingle falls outside the k smallest of n hashes with probability at most 1 - k / n.
    target_length = F.ceil(max_doc_size * (1 - F.pow(miss_rate, 1 / min_overlap)))
    return F.greatest(
        F.least(target_length, max_doc_size - min_overlap + 1), F.lit(0)
    ).cast("int")


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _build_shingles(width: int, sql_template: str = "concat_ws(' ', {})") -> Column:
    """Build shingles from the `words` column, keeping duplicates. `sql_template` combines each shingle's words."""
    shingle_expr = sql_template.format(
        ", ".join(f"get(words, first + {offset})" for offset in range(width))
    )
    return F.expr(
        f"transform(sequence(0, greatest(size(words) - {width}, 0)), first -> {shingle_expr})"
    )


def _sorted_shingle_hashes(width: int) -> Column:
    return F.sort_array(F.array_distinct(_build_shingles(width, "xxhash64({})")))


def _prepare_benchmark_items(
    benchmark: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    texts_df = benchmark.select(
        "item_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    ).distinct()
    shingled_df = (
        texts_df.withColumn("words", _words())
        .filter(F.size("words") > 0)
        .select(
            F.xxhash64("item_id", "text").alias("item"),
            "item_id",
            F.array_distinct(_build_shingles(width)).alias("shingles"),
            _sorted_shingle_hashes(width).alias("hashes"),
        )
    )
    return shingled_df.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    ).withColumn(
        "needed",
        F.expr(
            f"(n_shingles * {threshold.numerator} - 1) div {threshold.denominator} + 1"
        ),
    )


def _find_candidate_pairs(
    corpus: Corpus, items_df: DataFrame, width: int, miss_rate: float
) -> DataFrame:
    """Return the distinct (doc_id, item) pairs whose signatures share a hash."""
    item_signature = F.slice(
        "hashes", 1, (F.col("n_shingles") - F.col("needed") + 1).cast("int")
    )
    index_df, index_stats = materialize_measured(
        items_df.select("item", "needed", F.explode(item_signature).alias("hash")),
        n_rows=F.count("*"),
        least_needed=F.min("needed"),
    )
    max_signature_length = signature_length(
        F.size("hashes"), F.lit(index_stats["least_needed"] or 1), miss_rate
    )
    signatures_df = (
        corpus.texts()
        .select("doc_id", _words().alias("words"))
        .select("doc_id", _sorted_shingle_hashes(width).alias("hashes"))
        .select("doc_id", "hashes", F.size("hashes").alias("size"))
        .select(
            "doc_id",
            "size",
            F.posexplode(F.slice("hashes", 1, max_signature_length)).alias(
                "rank", "hash"
            ),
        )
    )
    if index_stats["n_rows"] <= MAX_BROADCAST_ROWS:
        matches_df = signatures_df.join(F.broadcast(index_df), "hash")
    else:
        matches_df = salted_join(
            signatures_df, index_df.hint("merge"), ["hash"], "inner"
        )
    in_signature = F.col("rank") < signature_length(
        F.col("size"), F.col("needed"), miss_rate
    )
    return matches_df.filter(in_signature).select("doc_id", "item").distinct()
