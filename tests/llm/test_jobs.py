"""End-to-end tests for the jobs and the pipeline on realistic, edge-case and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfmill.llm import jobs, jobs_sql, secret_scan
from tests.llm.support import (
    BLANK_TEXTS,
    assert_matches_sql,
    apply_random_edits,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import stopped_before_commit, read_table_rows, values


def scan_untrained(spark, data_dir):
    documents = jobs.read_documents(spark, data_dir)
    unlabelled_df = secret_scan.find_candidates(documents).selectExpr(
        "*", "boolean(NULL) AS is_secret"
    )
    forest = secret_scan.SecretForest.train(
        unlabelled_df, secret_scan.find_common_words(documents)
    )
    return secret_scan.scan_for_secrets(documents, forest)


REFERENCE_SQL = {
    jobs.exact_copies: jobs_sql.EXACT_DUPLICATES_SQL,
    jobs.near_copy_groups: jobs_sql.NEAR_DUPLICATE_GROUPS_SQL,
    jobs.benchmark_leaks: jobs_sql.BENCHMARK_CONTAMINATION_SQL,
}
# The pipeline covers its five operators, so they are not listed separately.
ALL_JOBS = [
    corpus_pipeline.run,
    jobs.page_texts,
    scan_untrained,
    jobs.toxicity_scores,
    jobs.stored_tokens,
    jobs.archived_pages,
]


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_result_matches_reference_sql(spark, sample_tables, job):
    assert_matches_sql(job(spark, sample_tables), sample_tables, REFERENCE_SQL[job])


def test_empty_tables_produce_no_rows(spark, tiny_tables, tmp_path):
    for table in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{tiny_tables}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    with ThreadPoolExecutor() as pool:
        assert not any(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), ALL_JOBS)
        )


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark, sample_tables):
    scores = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, sample_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out = [
        label
        for label in read_table_rows(sample_tables, "labels")
        if scores[label["doc_id"]].held_out
    ]
    n_misclassified = sum(
        scores[label["doc_id"]].predicted != label["toxic"] for label in held_out
    )
    assert n_misclassified <= sum(label["toxic"] for label in held_out) / 3


def test_pipeline_resumes_after_failure_and_each_stage_drops_expected_documents(
    spark, tmp_path, encode
):
    clean_texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(40)}
    benchmark_text = generate_text(99, 30)
    dropped_by_stage = {
        "quality": BLANK_TEXTS | {100: "### *** " * 100},
        "exact_dedup": {101: clean_texts[1].replace(" ", "\n")},
        "near_dedup": {102: apply_random_edits(clean_texts[2], 0, 3)},
        "decontamination": {103: f"{generate_text(103, 200)} {benchmark_text}"},
    }
    texts = clean_texts | {
        doc_id: text
        for dropped_texts in dropped_by_stage.values()
        for doc_id, text in dropped_texts.items()
    }
    documents_df = make_edge_case_corpus(spark, texts)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": range(35), "quality": [1] * 34 + [None]}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    output_dir = tmp_path / "corpus"
    with stopped_before_commit(output_dir, n_commits=1):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert [
        len(list(Path(output_dir, stage).iterdir()))
        for stage, _ in corpus_pipeline.STAGES
    ] == [1, 2, 1, 1, 1]

    remaining_ids = set(texts)
    for stage, dropped_texts in dropped_by_stage.items():
        remaining_ids -= dropped_texts.keys()
        (commit_marker,) = output_dir.glob(f"{stage}/*/_COMMITTED")
        stage_df = spark.read.parquet(str(commit_marker.parent))
        assert stage_df.columns == documents_df.columns and values(stage_df) == sorted(
            remaining_ids
        )
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(encode(text)) + 1 for doc_id, text in clean_texts.items()
    }
