"""The common input for all operators: documents with an id column and a text column."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmill.llm.files import Inboxes
from shelfmill.runtime import materialize_with_count

# Assumes a few numeric columns per row, which gives a hash table of tens of megabytes at this limit.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Corpus:
    """Documents with one row per id. Handles input edge cases consistently for all operators.

    - Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
    - Rows with a null id are dropped, since no result could reference them.
    - Rows are deduplicated by id, keeping the greatest text and breaking ties on the other columns.
    - Extra columns may have any name, type and value. Operators ignore them, and filters pass them through.
    """

    rows: DataFrame
    n_docs: int
    id_column: str
    text_column: str

    @classmethod
    def of(
        cls, rows: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> "Corpus":
        """Build a corpus from rows with integer ids. Text is only read and shuffled if ids need deduplicating."""
        rows = rows.filter(F.col(id_column).isNotNull())
        id_counts_df = rows.groupBy(F.col(id_column).alias("id")).count()
        n_docs, n_duplicate_ids = id_counts_df.agg(
            F.count("*"), F.count_if(F.col("count") > 1)
        ).first()
        if n_duplicate_ids:
            rank_col = f"place_{uuid.uuid4().hex}"
            window = Window.partitionBy(id_column).orderBy(
                F.desc(text_column), F.md5(F.to_json(F.struct("*")))
            )
            rows = (
                rows.withColumn(rank_col, F.row_number().over(window))
                .filter(F.col(rank_col) == 1)
                .drop(rank_col)
            )
        return cls(rows, n_docs, id_column, text_column)

    def texts(self, **extra_columns: Column) -> DataFrame:
        """Select doc_id and text (never null), followed by the named `extra_columns` expressions."""
        text = F.coalesce(
            F.make_valid_utf8(F.col(self.text_column).cast("string")), F.lit("")
        )
        return self.rows.select(
            F.col(self.id_column).cast("long").alias("doc_id"),
            text.alias("text"),
            *(column.alias(name) for name, column in extra_columns.items()),
        )

    def without(self, dropped: DataFrame) -> DataFrame:
        """Return the rows whose id is not in `dropped.doc_id`, with all columns unchanged."""
        return self._sifted(dropped, keep_listed=False)

    def only(self, wanted: DataFrame) -> DataFrame:
        """Return the `texts` rows whose id is in `wanted.doc_id`."""
        return Corpus(self.texts(), self.n_docs, "doc_id", "text")._sifted(
            wanted, keep_listed=True
        )

    def joined(self, ids: DataFrame, how: str) -> DataFrame:
        """Filter the rows with a left_semi or left_anti join on `ids.doc_id`."""
        return self.rows.alias("row").join(
            ids.alias("ids"), F.col(f"row.{self.id_column}") == F.col("ids.doc_id"), how
        )

    def _sifted(self, ids: DataFrame, keep_listed: bool) -> DataFrame:
        """Filter by id without shuffling the text.

        If there are too many ids to broadcast, each is routed to the partition that holds its row.
        """
        ids_df, n_ids = materialize_with_count(ids.select("doc_id"))
        if n_ids <= MAX_BROADCAST_ROWS:
            return self.joined(
                F.broadcast(ids_df), "left_semi" if keep_listed else "left_anti"
            )

        docs_df = self.texts(address=F.spark_partition_id(), row=F.struct("*")).drop(
            "text"
        )
        flags_df = ids_df.distinct().withColumn("is_listed", F.lit(True))
        flags_by_partition = Inboxes.deliver(
            docs_df.drop("row").join(flags_df, "doc_id", "left").fillna(False)
        )

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup_flags = flags_by_partition.finder("doc_id")
            for batch in filter(len, batches):
                is_listed = lookup_flags(batch["address"], batch["doc_id"].to_numpy())[
                    "is_listed"
                ].to_numpy(bool)
                yield batch.select(["row"]).filter(is_listed == keep_listed)

        return docs_df.mapInArrow(filter_batches, docs_df.select("row").schema).select(
            "row.*"
        )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise and count a DataFrame, then add a hint for joining it to the document text.

    Expects a few numeric columns and a join key without skew. Up to `MAX_BROADCAST_ROWS` rows are broadcast to avoid
    shuffling the text. Larger inputs use a sort-merge join, which shuffles both sides.
    """
    materialized_df, n_rows = materialize_with_count(df)
    return materialized_df.hint(
        "broadcast" if n_rows <= MAX_BROADCAST_ROWS else "merge"
    )


def is_held_out(n_buckets: int = 5) -> Column:
    """Check whether a document is in the holdout set. Depends only on doc_id, so the split is stable across runs."""
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0
