"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "_change"
COPIES = "_copies"


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that one version holds more often than the other: ``_change`` says
    ``added`` or ``removed``, ``_copies`` how many of them.

    Rows are equal if all columns are; NULL equals NULL. Both versions are
    stacked and counted in one aggregation, which Spark combines before the
    shuffle, however often a row is repeated.
    """
    columns = new.columns
    signed = new.withColumn(COPIES, F.lit(1)).unionByName(old.select(*columns).withColumn(COPIES, F.lit(-1)))
    left = signed.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)
    change = F.when(F.col(COPIES) > 0, F.lit("added")).otherwise(F.lit("removed"))
    return left.select(*columns, change.alias(CHANGE), F.abs(COPIES).alias(COPIES))


def changed_keys(changes: DataFrame, key: str) -> DataFrame:
    """Keys whose row was replaced by another one, given the changed rows of a
    table with one row per key."""
    return changes.groupBy(key).agg(F.count_distinct(CHANGE).alias("_sides")).where("_sides = 2").select(key)
