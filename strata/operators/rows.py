"""Whole-row operators: keyed deduplication, distinct, sorting with positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.quality import first_per_key
from strata.sources.tables import ORD


def dedupe_by_key(df: DataFrame, key: tuple[str, ...], keep: str = "last", order: str = ORD) -> DataFrame:
    """One whole row per key, the first or last by ``order`` (file order).

    Implemented as a ``min_by``/``max_by`` aggregation, combined map-side, so
    a key with many records never gathers them all in one task.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    return first_per_key(df, key, keep=keep, order=order)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns; NULL equals NULL."""
    return df.distinct()


def sort_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Ascending sort with NULLs last on each column (a range-partitioned sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in ``order`` without a global window.

    The frame is range-partitioned and sorted, stamped with a per-partition
    sequence and checkpointed (so both uses below see the same rows); row
    counts per partition (one row per partition) give each partition's
    offset, which is broadcast back. ``order`` must be total for the
    positions to be deterministic.
    """
    sorted_df = df.orderBy(*order).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    stamped = sorted_df.checkpoint(eager=True)
    sizes = stamped.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_base"))
    # One row per partition: a single-partition window over it is tiny.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    out = stamped.join(F.broadcast(offsets.select("_pid", "_off", "_base")), "_pid")
    out = out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_base") + 1).cast("bigint"))
    return out.drop("_pid", "_mid", "_off", "_base")


def file_positions(df: DataFrame, ordinal: str = ORD, name: str = "_pos") -> DataFrame:
    """0-based position of each row in file order across all input files.

    The offset of each file is the row count of the files before it: one
    aggregate row per file, broadcast back (bounded by the number of files).
    """
    files = df.groupBy(F.col(f"{ordinal}.f").alias("_f")).agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per input file: a single-partition window over it is tiny.
    w = Window.orderBy("_f").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).select("_f", "_off")
    out = df.join(F.broadcast(offsets), F.col(f"{ordinal}.f") == F.col("_f"))
    return out.withColumn(name, F.col("_off") + F.col(f"{ordinal}.r")).drop("_f", "_off")


def count_smaller(df: DataFrame, column: str, name: str) -> DataFrame:
    """Each distinct value of ``column`` and, as ``name``, the number of rows
    with a smaller one; NULL is smaller than any value.

    Values are counted, sorted into ranges and summed up range by range, so no
    task sees more than its range.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ordered = counts.orderBy(F.col(column).asc_nulls_first()).withColumn("_range", F.spark_partition_id())
    ordered = ordered.checkpoint(eager=True)
    before = Window.partitionBy("_range").orderBy(F.col(column).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    ranges = ordered.groupBy("_range").agg(F.sum("_n").alias("_all"))
    shift = F.sum("_all").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("_range", F.coalesce(shift, F.lit(0)).alias("_shift"))
    summed = ordered.withColumn("_within", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return summed.join(F.broadcast(ranges), "_range").select(column, (F.col("_shift") + F.col("_within")).alias(name))
