"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py hdfs:///tables hdfs:///corpus

Each stage writes Parquet output that the next stage reads. Filter stages preserve all input columns. The final stage
returns the segments of the packed sequences, with their token ids.
"""

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.llm.decontamination import drop_contaminated
from shelfmill.llm.exact_dedup import drop_exact_duplicates
from shelfmill.llm.jaccard_join import drop_near_duplicates
from shelfmill.llm.jobs import PACKED_END_ID, as_corpus, read_input, read_trusted
from shelfmill.llm.packing import pack_documents
from shelfmill.llm.quality import drop_low_quality
from shelfmill.llm.tokenizing import default_tokenizer_file
from shelfmill.runtime import new_staging_path
from shelfmill.session import build_session
from shelfmill.sources.storage import Location
from shelfmill.sources.tables import repartition_if_small, table_path

_COMMIT_MARKER = "_COMMITTED"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is an outlier relative to trusted documents in the same language."""
    return drop_low_quality(as_corpus(docs), read_trusted(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the first."""
    return drop_exact_duplicates(as_corpus(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(as_corpus(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(as_corpus(docs), read_input(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into full-length sequences, grouping similar documents, and return the segments."""
    segments_df = pack_documents(
        as_corpus(docs), default_tokenizer_file(), PACKED_END_ID
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's result.

    Each stage writes to its own subdirectory of `output`. Rerunning with the same `output` resumes after the last
    committed stage. The first stage drops null and empty texts, duplicate rows count once, and an empty table
    produces no segments. See the individual operators for details.
    """
    output_dir = output or new_staging_path(spark, "corpus")
    docs = repartition_if_small(
        read_input(spark, sf_dir, "documents"),
        table_path(sf_dir, "documents"),
        "doc_id",
    )
    for name, stage in STAGES:
        stage_dir = Location(spark, f"{output_dir}/{name}")
        if not stage_dir.glob(f"*/{_COMMIT_MARKER}"):
            attempt_path = f"{stage_dir.path}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(attempt_path)
            Location(spark, f"{attempt_path}/{_COMMIT_MARKER}").touch()
        docs = spark.read.parquet(
            stage_dir.glob(f"*/{_COMMIT_MARKER}")[0].removesuffix(_COMMIT_MARKER)
        )
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
