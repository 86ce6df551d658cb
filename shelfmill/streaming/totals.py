"""Incremental aggregation with retractions, for records that can be updated.

Spark's streaming aggregations don't support retractions. This module keeps the latest version of each record in the
state store and converts the stream into a signed changelog. Each batch then writes only its deltas to the totals,
without scanning or shuffling data from earlier batches.
"""

import pickle
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfmill.sources.versioned import AggregateTable
from shelfmill.streaming.batches import MicroBatch

# Keys that differ only in this many low bits share a state bucket, which avoids one Python call per key.
_STATE_BUCKET_BITS = 12


def build_changelog(
    records: DataFrame,
    key: str,
    version_cols: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Emit `value_cols` with `sign` +1 for each new latest record, and with -1 for the record it supersedes.

    The latest record per `key` has the highest `version_cols`, with nulls lowest. Key and versions must be integers.
    """
    # Flip the sign bit and encode as fixed-width hex so that lexicographic order matches numeric order.
    hex_versions = (
        F.lpad(F.hex(column.bitwiseXOR(-(2**63))), 16, "0") for column in version_cols
    )
    updates = records.select(
        F.shiftright(key, _STATE_BUCKET_BITS).alias("cell"),
        F.col(key).alias("key"),
        F.concat_ws("", *hex_versions).alias("version"),
        F.to_json(F.struct(*value_cols)).alias("record"),
    )
    buckets = updates.mapInPandas(_keep_latest_records, updates.schema).groupBy("cell")
    changelog = buckets.applyInPandasWithState(
        _update_bucket_state,
        "record string, sign int",
        "held binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    parsed = changelog.withColumn(
        "record", F.from_json("record", records.select(*value_cols).schema)
    )
    return parsed.select("record.*", "sign")


def add_to_totals(totals: AggregateTable, deltas: DataFrame, batch: MicroBatch) -> None:
    """Apply a batch's deltas idempotently. Batch 0 resets the totals, since a fresh query reprocesses all input."""
    write = totals.append if batch.number else totals.replace
    if totals.has(batch.label):
        # State is only updated when the batch is evaluated, so force evaluation even on a retry with nothing to write.
        batch.rows.write.format("noop").mode("append").save()
    else:
        write(totals.summed(deltas), batch.label)


def _keep_latest_records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest record per key in each frame to reduce skew from hot keys before the shuffle."""
    for pdf in frames:
        yield pdf.sort_values("version").drop_duplicates("key", keep="last")


def _update_bucket_state(
    _cell: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored = pickle.loads(state.get[0]) if state.exists else {}
    updates = {}
    for pdf in frames:
        for _, key, version, record in pdf.to_numpy():
            current = updates.get(key) or stored.get(key)
            if current is None or version > current[0]:
                updates[key] = version, record
    if updates:
        state.update((pickle.dumps(stored | updates),))
        added = [record for _, record in updates.values()]
        retracted = [stored[key][1] for key in updates if key in stored]
        yield pd.DataFrame(
            {
                "record": added + retracted,
                "sign": [1] * len(added) + [-1] * len(retracted),
            }
        )
