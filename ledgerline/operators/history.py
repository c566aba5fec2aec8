"""History operators over repeated change extracts.

A key recurs across batches; the same key and ``updated_at`` may be read by
several batches (overlap re-reads).  Every operator here partitions by the
entity key only, so the windows spread over the cluster and each task sees a
handful of observations per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_OF_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def start_of_time() -> Column:
    return F.lit("1900-01-01 00:00:00").cast("timestamp")


def end_of_time() -> Column:
    return F.lit("9999-12-31 00:00:00").cast("timestamp")


def dedup_rereads(df: DataFrame, key: str | Sequence[str], ts: str = "updated_at",
                  batch: str = "_batch_id") -> DataFrame:
    """One row per key and ``ts``: the row of the lowest batch id wins."""
    w = Window.partitionBy(*_keys(key), ts).orderBy(F.col(batch).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_rows(df: DataFrame, key: str | Sequence[str], ts: str = "updated_at",
                batch: str = "_batch_id") -> DataFrame:
    """Newest observation per key (greatest ``ts``, ties to the lowest batch)."""
    w = Window.partitionBy(*_keys(key)).orderBy(
        F.col(ts).desc_nulls_last(), F.col(batch).asc_nulls_last()
    )
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_state(df: DataFrame, key: str | Sequence[str], deleted: str = "is_deleted",
                 ts: str = "updated_at", batch: str = "_batch_id") -> DataFrame:
    """Newest observation per key, then dropped when that observation is deleted.

    A key deleted earlier but live in its newest observation is present.
    """
    newest = latest_rows(df, key, ts, batch)
    return newest.where(~F.coalesce(F.col(deleted), F.lit(False)))


def scd2(df: DataFrame, key: str, tracked: Sequence[str], excluded: Sequence[str] = (),
         deleted: str = "is_deleted", ts: str = "updated_at",
         batch: str = "_batch_id") -> DataFrame:
    """Versioned history with half-open ``[valid_from, valid_to)`` intervals.

    After re-reads are removed, a key's observations are ordered by ``ts``.
    An observation is kept when it is the first, when its delete flag flipped,
    or when it is live and either a tracked column changed or no excluded
    measure changed (so an update that changes nothing visible opens a
    version, and a measure-only update does not).  ``valid_to`` is the next
    kept observation's ``ts`` (deletes included), else 9999-12-31.  Deleted
    observations are then dropped; the first survivor opens at 1900-01-01.
    Columns compare one by one, null-safe, never by hash.
    """
    obs = dedup_rereads(df, key, ts, batch)
    w = Window.partitionBy(key).orderBy(ts)
    is_del = F.coalesce(F.col(deleted), F.lit(False))
    obs = obs.withColumn("_del", is_del)
    prev_del = F.lag("_del").over(w)
    first = F.row_number().over(w) == 1
    tracked_changed = F.lit(False)
    for c in tracked:
        tracked_changed = tracked_changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    if excluded:
        measures_same = F.lit(True)
        for c in excluded:
            measures_same = measures_same & F.col(c).eqNullSafe(F.lag(c).over(w))
        live_keep = tracked_changed | measures_same
    else:
        live_keep = F.lit(True)
    keep = first | (F.col("_del") != prev_del) | (~F.col("_del") & live_keep)
    kept = obs.withColumn("_keep", keep).where("_keep").drop("_keep")
    w2 = Window.partitionBy(key).orderBy(ts)
    kept = kept.withColumn("valid_to", F.coalesce(F.lead(ts).over(w2), end_of_time()))
    live = kept.where(~F.col("_del"))
    w3 = Window.partitionBy(key).orderBy(ts)
    return (
        live.withColumn(
            "valid_from",
            F.when(F.row_number().over(w3) == 1, start_of_time()).otherwise(F.col(ts)),
        )
        .withColumn("is_current", F.col("valid_to") == end_of_time())
        .drop("_del")
    )


def observed_intervals(df: DataFrame, key: Sequence[str], seen: str, value: str) -> DataFrame:
    """Collapse runs of equal values (null equals null) into intervals.

    Per key, rows ordered by ``seen``; each run of consecutive equal values
    becomes one interval from its first ``seen`` to the next run's start,
    else 9999-12-31.  A, B, A is three intervals.
    """
    w = Window.partitionBy(*key).orderBy(seen)
    changed = ~F.col(value).eqNullSafe(F.lag(value).over(w)) | (F.row_number().over(w) == 1)
    starts = df.withColumn("_chg", changed).where("_chg").drop("_chg")
    w2 = Window.partitionBy(*key).orderBy(seen)
    nxt = F.lead(seen).over(w2)
    return (
        starts.withColumn("valid_from", F.col(seen))
        .withColumn("valid_to", F.coalesce(nxt, F.lit("9999-12-31").cast("date")))
        .withColumn("is_latest", nxt.isNull())
    )


def winning_revision(records: DataFrame, trailers: DataFrame, keys: Sequence[str],
                     revision: str = "revision") -> DataFrame:
    """Highest revision per key over records and trailers together.

    Returns (keys..., revision) of the winners; arrival order is irrelevant,
    and a winning revision made of trailers alone still wins.
    """
    both = records.select(*keys, revision).unionByName(trailers.select(*keys, revision))
    return both.groupBy(*keys).agg(F.max(revision).alias(revision))
