"""Tests for output tables: atomic writes, idempotency per label, and compaction."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from shelfmill import schemas
from shelfmill.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    require_same_rows,
)
from shelfmill.sources.storage import Location
from shelfmill.sources.versioned import (
    ConcurrentWriteError,
    KeyedTable,
    Quarantine,
    AggregateTable,
    Table,
    publish,
)
from tests.support import assert_rows, frame, stopped_before_commit, values

SCHEMA = schemas.columns(key=schemas.LONG, version=schemas.LONG, text=schemas.TEXT)


def test_missing_table_raises_and_new_table_is_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()
    Table(spark, tmp_path, SCHEMA).create()
    assert Table(spark, tmp_path).read().columns == SCHEMA.names
    assert Table(spark, tmp_path).read().isEmpty()


def test_overwrite_does_not_affect_existing_readers(spark, tmp_path):
    snapshot_df = publish(spark.range(2), tmp_path)
    Table(spark, tmp_path).create(spark.range(9))
    publish(snapshot_df.selectExpr("id + 10 AS id"), tmp_path)
    table = Table(spark, tmp_path)
    assert (values(snapshot_df), values(table.read())) == ([0, 1], [10, 11])
    assert len(table.folders()) == len(table.obsolete_folders()) == 1


def test_uncommitted_write_is_invisible_and_retry_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(1), "a")
    with stopped_before_commit(tmp_path):
        table.append(spark.range(1, 3), "b")
    assert values(table.read()) == [0] and not table.has("b")
    for _ in range(2):
        assert values(table.append(spark.range(1, 3), "b")) == [1, 2]
    assert values(table.read()) == [0, 1, 2]
    assert values(table.read(before="b")) == [0]


def test_failed_check_aborts_write(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, "key")
    with pytest.raises(ConstraintViolation, match="repeated"):
        table.upsert(
            frame(spark, SCHEMA, [(1, 1, "a"), (1, 2, "b")]),
            check=lambda df: enforce_constraints(df, ["key"]),
        )
    assert not table.exists()


def test_concurrent_write_is_detected(spark, tmp_path):
    with pytest.raises(ConcurrentWriteError):
        Table(spark, tmp_path).append(
            spark.range(1),
            check=lambda _: Table(spark, tmp_path).append(spark.range(5, 6)),
        )
    assert values(Table(spark, tmp_path).read()) == [5]


def test_only_one_of_two_racing_writers_commits(spark, tmp_path, monkeypatch):
    deferred_markers = []

    def append_with_deferred_commit_marker(_):
        with monkeypatch.context() as patch:
            patch.setattr(
                Location, "touch", lambda marker: deferred_markers.append(marker)
            )
            Table(spark, tmp_path).append(spark.range(5, 6))

    with pytest.raises(ConcurrentWriteError):
        Table(spark, tmp_path).append(
            spark.range(1), check=append_with_deferred_commit_marker
        )
    deferred_markers[0].touch()
    assert values(Table(spark, tmp_path).read()) == [5]


def test_aggregate_table_sums_deltas_and_drops_zero_totals(spark, tmp_path):
    table = AggregateTable(
        spark, tmp_path, schemas.columns(name=schemas.TEXT, n=schemas.LONG), ["name"]
    )
    table.max_layers = 2
    for deltas in (
        [("a", 2), (None, 1)],
        [("a", -1), ("b", 1)],
        [("a", -1), (None, 1)],
    ):
        table.append(frame(spark, table.schema, deltas))
    assert_rows(table.read(), [("b", 1), (None, 2)])


def test_label_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, tmp_path).append(spark.range(1), "../elsewhere")


def test_small_appends_are_compacted_without_rewriting_large_base_layer(
    spark, tmp_path
):
    table = Table(spark, tmp_path, max_layers=3)
    table.create(spark.range(100_000))
    (base_folder,) = table.folders()
    for n in range(1, 7):
        table.append(spark.range(-n, -n + 1, numPartitions=1), f"batch-{n}")
    assert table.folders()[0] == base_folder and len(table.folders()) == 3
    assert values(table.read().filter("id < 2")) == list(range(-6, 2))

    for folder in table.obsolete_folders():
        Path(urlparse(folder).path, "_COMMITTED").unlink()
    assert table.read().count() == 100_006 and table.has("batch-6")


@pytest.mark.parametrize(
    "version", [[], ["version"]], ids=["last_write_wins", "greatest_version_wins"]
)
def test_upserts_match_reference_model(spark, tmp_path, version):
    rng, model = random.Random(1), {}
    table = KeyedTable(spark, tmp_path, SCHEMA, "key", version, max_layers=3)
    for batch_id in range(5):
        batch = [
            (key, rng.choice([None, 1, 2, 3]), f"from {batch_id}")
            for key in rng.sample(range(12), 6)
        ]
        updates = [
            r
            for r in batch
            if not version or r[0] not in model or (r[1] or 0) >= (model[r[0]][1] or 0)
        ]
        model |= {row[0]: row for row in updates}

        table.upsert(frame(spark, SCHEMA, batch), str(batch_id))
        assert_rows(table.read(), model.values())
    assert_rows(
        table.merge(frame(spark, SCHEMA, [(99, 0, "new")])),
        [*model.values(), (99, 0, "new")],
    )
    assert len(table.folders()) == 1


def test_quarantine_deduplicates_rejected_rows(spark, tmp_path):
    for _ in range(2):
        Quarantine(spark, tmp_path, "rows").append(spark.range(2))
    assert values(Quarantine(spark, tmp_path, "rows").read()) == [0, 1]


@pytest.mark.parametrize(
    ("row", "parent_keys", "reason"),
    [
        ((None, 1), [1], "missing:key"),
        ((2, None), [1], "missing:parent"),
        ((2, 9), [1], "unknown:parent"),
        ((1, 1), [1], "repeated"),
        ((2, 2), [1, 2, 2], "repeated"),
    ],
)
def test_constraint_violation_reports_reason(spark, row, parent_keys, reason):
    df = frame(spark, "key long, parent long", [(1, 1), row])
    parent_df = frame(spark, "parent long", zip(parent_keys))
    with pytest.raises(ConstraintViolation, match=reason):
        enforce_constraints(df, ["key"], {"parent": parent_df})


@pytest.mark.parametrize(
    "changed",
    [[("a", None)], [(None, "a")] * 2, [("a", None), ("a", "")], [("a", None)] * 3],
)
def test_require_same_rows_detects_mismatches(spark, changed):
    expected_df = frame(spark, "x string, y string", [("a", None)] * 2)
    require_same_rows(expected_df, expected_df.repartition(2))
    with pytest.raises(ConstraintViolation):
        require_same_rows(expected_df, frame(spark, "x string, y string", changed))
