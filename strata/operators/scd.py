"""Slowly changing dimensions built from event rows.

* ``scd_type1``: one row per key with the attributes of its last event.
* ``scd_type2``: one version per event, numbered by time, with a validity
  range ending at the next version's start (no change detection).
* ``change_history``: Type 2 with change detection: a row opens a version
  only when its tracked attributes differ from the current version.
* ``new_versions``: what a batch of such versions adds to a stored history.

All three scale with hot keys: Type 1 is a map-side combined aggregation and
the others use ``grouped_scan``'s bucketed windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sequence import Lag, Lead, grouped_scan


def scd_type1(df: DataFrame, key: str, attributes: list[str], order: list[Column]) -> DataFrame:
    """Latest attributes per key (by ``order``); NULL keys form one row."""
    row = F.max_by(F.struct(*[F.col(a) for a in attributes]), F.struct(*order)).alias("_row")
    return df.groupBy(key).agg(row).select(key, *[F.col(f"_row.{a}").alias(a) for a in attributes])


def scd_type2(
    df: DataFrame,
    key: str,
    start: str,
    tiebreak: list[Column],
    bucket: Column,
    version: str = "version",
    start_name: str = "effective_start_date",
    end_name: str = "effective_end_date",
    current_name: str = "is_current",
) -> DataFrame:
    """One version per row: number by ``start`` (NULLs last, then ``tiebreak``).

    The end of a version is the start of the key's next version, NULL on the
    last one; a version is current when its end is NULL. A NULL start on the
    last row therefore leaves two current versions.
    """
    order = [F.col(start).isNull(), F.col(start), *tiebreak]
    out = grouped_scan(
        df.withColumn(start_name, F.col(start)),
        [key],
        order,
        bucket,
        rank=version,
        lead=Lead(start_name, end_name),
    )
    return out.withColumn(current_name, F.col(end_name).isNull())


def change_history(
    df: DataFrame,
    key: str,
    attributes: list[str],
    order: list[Column],
    bucket: Column,
    version: str = "version",
    current_name: str = "is_current",
) -> DataFrame:
    """Versions of ``attributes`` per key, opened only on a change.

    A row whose attributes equal (NULL-safe) those of the key's previous row
    is dropped: the previous row either opened the current version or
    matched it. The remaining rows are numbered in ``order``; the last one
    per key is current.
    """
    with_prev = grouped_scan(df, [key], order, bucket, lag=Lag(tuple(attributes), "_prev"))
    same = F.lit(True)
    for a in attributes:
        same = same & F.col(a).eqNullSafe(F.col(f"_prev.{a}"))
    changes = with_prev.where(F.col("_prev").isNull() | ~same).drop("_prev")
    numbered = grouped_scan(
        changes.withColumn("_one", F.lit(1)),
        [key],
        order,
        bucket,
        rank=version,
        lead=Lead("_one", "_next"),
    )
    return numbered.withColumn(current_name, F.col("_next").isNull()).drop("_one", "_next")


def rows_of_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The rows of ``history`` whose key is in ``batch`` (NULL is a key).

    The batch's keys go to all tasks, so that merging a small batch shuffles
    no more of a long history than it touches.
    """
    keys = batch.select(F.col(key).alias("_touched"))
    return history.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("_touched")), "left_semi")


def new_versions(history: DataFrame | None, batch: DataFrame, key: str, attributes: list[str], version: str = "version") -> DataFrame:
    """Versions that a batch adds to ``history``, numbered from its last ones.

    ``batch`` is the ``change_history`` of the batch's own rows. Neighbours in
    it differ already, so only its first version of a key can equal the one
    that is current in ``history``, and is then no change. History rows are
    never altered: a key's highest version is the current one. NULL is a key.
    """
    batch = batch.select(key, version, *attributes)
    if history is None:
        return batch
    current = history.groupBy(F.col(key).alias("_key")).agg(
        F.max(version).alias("_last"), F.max_by(F.struct(*attributes), version).alias("_held")
    )
    first = batch.where(F.col(version) == 1)
    same = F.lit(True)
    for a in attributes:
        same = same & F.col(a).eqNullSafe(F.col(f"_held.{a}"))
    known = first.join(current, F.col(key).eqNullSafe(F.col("_key"))).select("_key", "_last", same.cast("int").alias("_same"))
    numbered = batch.join(known, F.col(key).eqNullSafe(F.col("_key")), "left")
    number = F.col(version) + F.coalesce(F.col("_last") - F.col("_same"), F.lit(0))
    fresh = numbered.where((F.col(version) > 1) | (F.coalesce("_same", F.lit(0)) == 0))
    return fresh.select(key, number.cast("int").alias(version), *attributes)


def with_current(history: DataFrame, key: str, version: str = "version", current_name: str = "is_current") -> DataFrame:
    """``history`` with a flag on the highest version of each key."""
    last = history.groupBy(F.col(key).alias("_key")).agg(F.max(version).alias("_last"))
    out = history.join(last, F.col(key).eqNullSafe(F.col("_key")))
    return out.withColumn(current_name, F.col(version) == F.col("_last")).drop("_key", "_last")
