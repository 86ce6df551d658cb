"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged: elements with the same label path map to one node. A node has low
importance if it is the same across pages, and high importance if it varies.

- Its presentation importance increases with the entropy of its styles (its sequences of child elements).
- Its content importance is 1 minus the entropy of its texts' distribution across pages.

The tree is built as a DataFrame aggregation, so no task holds an entire host in memory. Each partition receives only
the nodes for its own pages, aggregates their importance bottom-up, and prunes low-importance subtrees (see `pruning`).

Entropy can't detect comments, rotating ads or the template of a single-page host, so importance is also
weighted by each element's markup hints and link density.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.llm.arrays import slice_batches_by_bytes
from shelfmill.llm.corpus import Corpus
from shelfmill.llm.dom import PROSE_TAGS, Element, Page, parse
from shelfmill.llm.files import Inboxes
from shelfmill.llm.pruning import NodeStats, ScoredPage
from shelfmill.runtime import stage

_HOST_PATTERN = re.compile(
    r"\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", re.IGNORECASE
)
_OBSERVATIONS_SCHEMA = "address long, page long, node long, is_style boolean, feature long, length long, linked long"


def extract_main_text(
    pages: Corpus, url_column: str = "url", min_importance: float = 0.55
) -> DataFrame:
    """Return doc_id, url and the extracted text for every page of an HTML corpus.

    The text consists of the retained blocks in document order, with character references decoded and whitespace
    collapsed to single spaces. A subtree is pruned if its importance is below `min_importance` times that of the
    page's most informative text.

    Null or empty HTML and boilerplate-only pages produce an empty text. There is no limit on page length or depth.
    Duplicate pages count once in the tree and get the same text, a page without a host is treated as its own site,
    and an empty corpus produces no rows. See `Corpus` for the handling of null ids, duplicate rows and extra columns.
    """
    pages_df = pages.texts(
        url=F.col(url_column).cast("string"), address=F.spark_partition_id()
    )
    observations_df = stage(
        pages_df.mapInArrow(_extract_observations, _OBSERVATIONS_SCHEMA)
    )
    partition_nodes_df = (
        observations_df.filter("is_style").select("address", "node").distinct()
    )
    tree = Inboxes.deliver(
        partition_nodes_df.join(
            _build_style_tree(observations_df).hint("merge"), "node"
        )
    )
    return pages_df.mapInArrow(
        partial(_extract_text_batches, tree, min_importance),
        "doc_id long, url string, text string",
    )


def _build_style_tree(observations_df: DataFrame) -> DataFrame:
    """Aggregate observations into one row per node with the fields of `NodeStats`."""
    features_df = observations_df.groupBy("node", "is_style", "feature").agg(
        F.count_distinct("page").alias("n"),
        F.max("length").alias("length"),
        F.max("linked").alias("linked"),
    )
    n, is_style = F.col("n"), F.col("is_style")
    n_pages = F.sum(F.when(is_style, n))
    total_length = F.sum(n * F.col("length"))
    text_entropy = F.zeroifnull(
        F.try_divide(
            F.sum(n * F.col("length") * F.log(n)), total_length * F.log(n_pages)
        )
    )
    link_density = F.zeroifnull(F.try_divide(F.sum(n * F.col("linked")), total_length))
    return features_df.groupBy("node").agg(
        F.round(
            F.log(n_pages) - F.sum(F.when(is_style, n * F.log(n))) / n_pages, 6
        ).alias("style_entropy"),
        # Repetition across only a few pages is weak evidence of boilerplate, so it is down-weighted.
        F.round(
            (1 - text_entropy * (n_pages - 1) / n_pages) * (1 - link_density), 6
        ).alias("content_importance"),
        (total_length / n_pages).alias("length"),
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _place(row: dict) -> tuple[Page, dict[Element, int]]:
    """Parse a page and map its elements to node ids. Same-label paragraphs share a node; containers are numbered."""
    page = parse(row["text"])
    host_match = _HOST_PATTERN.match(row["url"] or "")
    node_ids = {
        page.elements[0]: _hash(
            host_match[1].lower()
            if host_match and host_match[1]
            else f"/{row['doc_id']}"
        )
    }
    for parent in page.elements:
        label_counts = {}
        for child in parent.children:
            label_counts[child.label] = label_counts.get(child.label, 0) + (
                child.tag not in PROSE_TAGS and not parent.in_article
            )
            node_ids[child] = _hash(
                f"{node_ids[parent]} {child.label} {label_counts[child.label]}"
            )
    return page, node_ids


def _extract_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the styles and texts observed at each node of each page."""
    for batch in slice_batches_by_bytes(batches):
        observations = []
        for row in batch.to_pylist():
            page, node_ids = _place(row)
            boilerplate = page.furniture()
            page_hash = _hash(
                " ".join(
                    text for element, text, _ in page.runs if element not in boilerplate
                )
            )
            styles = {
                (node_ids[element], " ".join(child.label for child in element.children))
                for element in node_ids
            }
            features = [
                (node_id, True, _hash(style), 0, 0) for node_id, style in styles
            ]
            run_counts = Counter(
                (node_ids[element], text, link_length)
                for element, text, link_length in page.runs
            )
            features += [
                (node_id, False, _hash(text), n * len(text), n * link_length)
                for (node_id, text, link_length), n in run_counts.items()
            ]
            observations += [
                (row["address"], page_hash, *feature) for feature in features
            ]
        yield pa.record_batch(
            list(zip(*observations)),
            names=[field.split()[0] for field in _OBSERVATIONS_SCHEMA.split(",")],
        )


def _extract_text_batches(
    tree: Inboxes, min_importance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lookup_nodes = tree.finder("node")
    for batch in slice_batches_by_bytes(batches, 2**19):
        parsed_pages = [_place(row) for row in batch.to_pylist()]
        node_rows = lookup_nodes(
            batch["address"],
            np.unique(
                [
                    node_id
                    for _, node_ids in parsed_pages
                    for node_id in node_ids.values()
                ]
            ),
        )
        node_stats = {
            node_id: NodeStats(*fields)
            for node_id, *fields in node_rows[list(NodeStats._fields)].itertuples()
        }
        texts = [
            ScoredPage(page, node_ids, node_stats).main_text(min_importance)
            for page, node_ids in parsed_pages
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "url": batch["url"], "text": texts}
        )
