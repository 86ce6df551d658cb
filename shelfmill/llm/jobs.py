"""Jobs that run the corpus operators with default settings on a directory of Parquet tables.

| Table | Columns |
| --- | --- |
| documents | doc_id, text, lang, source, and any others |
| pages | page_id, url, html |
| labels | doc_id, quality and toxic as 0 or 1, for a subset of documents |
| benchmark | item_id, text |
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.llm import warc
from shelfmill.llm.corpus import Corpus, is_held_out
from shelfmill.llm.decontamination import find_contamination
from shelfmill.llm.exact_dedup import find_exact_duplicates
from shelfmill.llm.jaccard_join import find_near_duplicate_groups
from shelfmill.llm.packing import pack_documents
from shelfmill.llm.quality import score_quality
from shelfmill.llm.style_tree import extract_main_text
from shelfmill.llm.token_store import read_tokens, write_tokens
from shelfmill.llm.tokenizing import default_tokenizer_file
from shelfmill.llm.toxicity import ToxicityModel
from shelfmill.runtime import new_staging_path
from shelfmill.sources.tables import repartition_if_small, table_path

STORED_END_ID = 0
PACKED_END_ID = 1
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def as_corpus(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> Corpus:
    """Build a corpus with `Corpus.of`, lowering the session's Arrow batch size unless it is already configured.

    Spark's default limit suits short rows. With documents, it uses over 100 MB of off-heap memory per task.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return Corpus.of(df, id_column, text_column)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> Corpus:
    """Read the `documents` table as a corpus."""
    return _read_corpus(spark, data_dir, "documents", "doc_id", "text")


def read_pages(spark: SparkSession, data_dir: str) -> Corpus:
    """Read the `pages` table as an HTML corpus."""
    return _read_corpus(spark, data_dir, "pages", "page_id", "html")


def read_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doc_id of each document labelled as high quality."""
    return (
        read_input(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts_df = extract_main_text(read_pages(spark, data_dir)).withColumnRenamed(
        "doc_id", "page_id"
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents, paired with the benchmark items they contain."""
    return find_contamination(
        read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for model evaluation."""
    corpus = read_documents(spark, data_dir)
    model = ToxicityModel.train(
        corpus, read_input(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(corpus).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_windows",
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a model trained on high-quality documents, and flag those to keep."""
    return score_quality(read_documents(spark, data_dir), read_trusted(spark, data_dir))


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then read back the location, length and checksum of each."""
    output_dir = output or new_staging_path(spark, "tokens")
    write_tokens(
        read_documents(spark, data_dir),
        output_dir,
        default_tokenizer_file(),
        STORED_END_ID,
    )
    return (
        read_tokens(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, and return the position and checksum of each chunk."""
    chunks_df = pack_documents(
        read_documents(spark, data_dir), default_tokenizer_file(), PACKED_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back a summary of each record."""
    output_dir = output or new_staging_path(spark, "archives")
    warc.write_archives(read_pages(spark, data_dir), output_dir)
    records_df = warc.summarise_records(
        warc.read_chunks(warc.list_archives(spark, output_dir))
    )
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_intact",
    )


def _read_corpus(
    spark: SparkSession, data_dir: str, table: str, id_column: str, text_column: str
) -> Corpus:
    df = repartition_if_small(
        read_input(spark, data_dir, table), table_path(data_dir, table), id_column
    )
    return as_corpus(df, id_column, text_column)
