"""Versioned output tables on plain Parquet that support reruns and failure recovery.

Spark cannot merge into a Parquet table or overwrite one that it is reading. Each write therefore goes to a new
numbered subdirectory and is committed by creating a marker file in it. Nothing is overwritten or deleted, so
readers never see a partial write, a failed run leaves the table unchanged, and object stores work as well as
HDFS. A table supports one writer at a time; if two writes overlap, the one that finishes last fails.

A write may have a label, such as a batch ID, that acts as an idempotency key. Writing with an already committed
label is a no-op, which gives exactly-once writes when a stream or scheduler retries.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmill.functions.logic import any_of
from shelfmill.operators.ordering import latest_per_key
from shelfmill.operators.reshaping import create_empty_df
from shelfmill.sources.storage import Location

MAX_DELTA_COMMITS = 16

_COMMIT_MARKER = "_COMMITTED"
# A claim file reserves a commit number, since only one writer can create it.
_CLAIM_PREFIX = "_claim-"
# The commit that creates an empty table. It only stores the schema, and readers skip it.
_INITIAL_VERSION = 0

Check = Callable[[DataFrame], None]


class ConcurrentWriteError(Exception):
    """Raised when another job writes to the table concurrently."""


class _Commit(NamedTuple):
    """A committed write. It supersedes all earlier commits numbered `since` or higher."""

    number: int
    since: int
    label: str
    path: str


class Table:
    """A versioned table supporting overwrite and append. If omitted, `schema` is inferred from the files.

    A write's optional `check` callback validates the written rows before the commit, and raises to abort it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        max_layers: int = MAX_DELTA_COMMITS,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.max_layers = max_layers

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._writes())

    def has(self, label: str) -> bool:
        """Return whether a commit with `label` exists."""
        return self._labelled(label) is not None

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or populated with `rows`."""
        if self.exists():
            return
        if rows is None:
            self._write(
                create_empty_df(self.spark, self.schema),
                _INITIAL_VERSION,
                _INITIAL_VERSION,
            )
        else:
            self.replace(rows)

    def replace(
        self, rows: DataFrame, label: str = "", check: Check | None = None
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return the committed rows."""
        return self._scan(
            self._labelled(label)
            or self._write(rows, self._next_number(), _INITIAL_VERSION, label, check)
        )

    def append(
        self, rows: DataFrame, label: str = "", check: Check | None = None
    ) -> DataFrame:
        """Append `rows` and return the committed rows."""
        commit = self._labelled(label)
        if commit is None:
            self._compact()
            number = self._next_number()
            commit = self._write(rows, number, number, label, check)
        return self._scan(commit)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding the commit labelled `before`. Later writes don't affect it."""
        return self._combine(self._layers(before))

    def folders(self) -> list[str]:
        """Return the Parquet directories in the current snapshot, oldest first."""
        return [commit.path for commit in self._layers()]

    def obsolete_folders(self) -> list[str]:
        """Return superseded and uncommitted directories, for a retention job to delete while the table is idle."""
        active_paths = {commit.path for commit in self._layers() or self._writes()}
        return [
            path
            for path in Location(self.spark, self.path).glob("[0-9]*")
            if path not in active_paths
        ]

    def _writes(self) -> list[_Commit]:
        commits = []
        for marker in Location(self.spark, self.path).glob(f"*/{_COMMIT_MARKER}"):
            commit_dir = marker.removesuffix(f"/{_COMMIT_MARKER}")
            number, since, _, *label = commit_dir.rsplit("/", 1)[1].split("-", 3)
            commits.append(_Commit(int(number), int(since), "".join(label), commit_dir))
        return sorted(commits)

    def _labelled(self, label: str) -> _Commit | None:
        return (
            next((commit for commit in self._writes() if commit.label == label), None)
            if label
            else None
        )

    def _next_number(self) -> int:
        claimed = [
            int(path.rpartition(_CLAIM_PREFIX)[2])
            for path in Location(self.spark, self.path).glob(f"{_CLAIM_PREFIX}*")
        ]
        return (
            max(
                claimed or [commit.number for commit in self._writes()],
                default=_INITIAL_VERSION,
            )
            + 1
        )

    def _layers(self, before: str | None = None) -> list[_Commit]:
        """Return the snapshot's active commits (its layers), oldest first."""
        layers = []
        for commit in self._writes():
            if commit.label == before:
                break
            if commit.number != _INITIAL_VERSION:
                layers = [layer for layer in layers if layer.number < commit.since] + [
                    commit
                ]
        return layers

    def _write(
        self,
        rows: DataFrame,
        number: int,
        since: int,
        label: str = "",
        check: Check | None = None,
    ) -> _Commit:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        self.schema = self.schema or rows.schema.toNullable()
        name = f"{number:08d}-{since:08d}-{uuid.uuid4().hex[:8]}" + (
            f"-{label}" if label else ""
        )
        commit = _Commit(number, since, label, f"{self.path}/{name}")
        prior_commits = self._writes()
        rows.to(self.schema).write.partitionBy(self.partition_by).parquet(commit.path)
        if check:
            check(self._scan(commit))
        claim_file = Location(self.spark, f"{self.path}/{_CLAIM_PREFIX}{number:08d}")
        if self._writes() != prior_commits or (
            number != _INITIAL_VERSION and not claim_file.claim()
        ):
            raise ConcurrentWriteError(
                f"Another job has written to {self.path}; this write was not applied."
            )
        Location(self.spark, f"{commit.path}/{_COMMIT_MARKER}").touch()
        return commit

    def _compact(self) -> None:
        """Compact the most recent layers into one when the table reaches `max_layers`.

        An older layer is included only if it is at most twice the combined size of all newer ones. This keeps
        write amplification logarithmic and avoids rewriting a large table for small appends.
        """
        layers = self._layers()
        if len(layers) < self.max_layers:
            return
        sizes = [Location(self.spark, layer.path).size().n_bytes for layer in layers]
        start = len(layers) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._write(
            self._combine(layers[start:]), self._next_number(), layers[start].since
        )

    def _combine(self, layers: Sequence[_Commit]) -> DataFrame:
        if layers:
            return self._scan(*layers)
        if self.schema is not None:
            return create_empty_df(self.spark, self.schema)
        if not self.exists():
            raise FileNotFoundError(f"No table at {self.path}")
        return self._scan(self._writes()[0]).limit(0)

    def _scan(self, *commits: _Commit) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(commit.path for commit in commits))


class KeyedTable(Table):
    """A merge-on-read table with one row per `key`, maintained by upserts.

    An upsert writes only a delta that is merged with earlier layers at read time, so its cost scales with the
    batch size rather than the table size. For each key, the row with the highest `version` columns is kept,
    with ties going to the latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        version: Sequence[str] = (),
        max_layers: int = MAX_DELTA_COMMITS,
    ):
        super().__init__(spark, path, schema, max_layers=max_layers)
        self.key = key
        self._precedence = [*version, "_layer"]
        self._is_versioned = bool(version)

    def upsert(
        self, rows: DataFrame, label: str = "", check: Check | None = None
    ) -> DataFrame:
        """Insert or replace whole rows and return the committed rows. `rows` must be unique by key."""
        return self.append(rows, label, check)

    def merge(self, rows: DataFrame, check: Check | None = None) -> DataFrame:
        """Upsert with copy-on-write: rewrite and return the whole table, so later reads need no join."""
        return self.replace(
            self._overlay([*map(self._scan, self._layers()), rows.to(self.schema)]),
            check=check,
        )

    def _combine(self, layers: Sequence[_Commit]) -> DataFrame:
        return (
            self._overlay([self._scan(layer) for layer in layers])
            if layers
            else super()._combine(layers)
        )

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge the deltas into the base layer, deduplicating only the keys that appear in a delta."""
        base, *deltas = layers
        if not deltas:
            return base
        delta_keys = self._stack(deltas).select(self.key)
        candidates = (
            [base.join(delta_keys, self.key, "left_semi"), *deltas]
            if self._is_versioned
            else deltas
        )
        latest = self._stack(candidates)
        if len(candidates) > 1:
            latest = latest_per_key(latest, [self.key], self._precedence)
        unchanged = base.join(delta_keys, self.key, "left_anti")
        return unchanged.unionByName(latest.drop("_layer")).select(self.schema.names)

    @staticmethod
    def _stack(layers: Sequence[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layers)),
        )


class AggregateTable(Table):
    """Running totals grouped by `groups`, stored as deltas so that each write contains only the changed groups.

    A group is dropped when all its measures sum to zero. Use integer or decimal measures so they cancel exactly.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, groups: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.groups = list(groups)

    def summed(self, deltas: DataFrame) -> DataFrame:
        """Sum `deltas` by group, dropping groups with no nonzero measure."""
        measure_cols = [name for name in self.schema.names if name not in self.groups]
        sums = deltas.groupBy(self.groups).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
        return sums.filter(any_of(F.col(name) != 0 for name in measure_cols))

    def _combine(self, layers: Sequence[_Commit]) -> DataFrame:
        return self.summed(super()._combine(layers))


class Quarantine(Table):
    """A table of rejected rows from all runs, stored in `<output>/quarantine/<name>`."""

    def __init__(self, spark: SparkSession, output: str, name: str):
        super().__init__(spark, f"{output}/quarantine/{name}")

    def read(self, before: str | None = None) -> DataFrame:
        """Read the rejected rows, deduplicated across redeliveries and reruns."""
        return super().read(before).distinct()


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the contents of the table at `path` with `rows` and return the committed rows."""
    return Table(rows.sparkSession, path, partition_by=partition_by).replace(rows)
