"""Profiles of tables, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import sql_name, strip


def _cells(table: str, df: DataFrame, converted: dict[str, Column]) -> DataFrame:
    """One row per row and column of ``df``, with the value as text."""
    cells = []
    for name, kind in df.dtypes:
        value = F.col(sql_name(name))
        if kind in ("double", "float"):
            value = F.when(~F.isnan(value), value)
        lost = value.isNotNull() & converted[name].isNull() if name in converted else F.lit(False)
        padded = F.coalesce(strip(name) != value, F.lit(False)) if kind == "string" else F.lit(False)
        fields = {"column_name": F.lit(name), "value": value.cast("string"), "padded": padded, "lost": lost}
        cells.append(F.struct(*(v.alias(k) for k, v in fields.items())))
    return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*cells)).alias("c")).select("table_name", "c.*")


def profile_columns(tables: dict[str, DataFrame], converted: dict[str, dict[str, Column]]) -> DataFrame:
    """One row per table and column: row_count, null_rows, distinct_values,
    top_rows (rows with the most frequent value), padded_rows (text with white
    space at either end) and lost_rows (values that ``converted``, an
    expression per table and column, turns into NULL).

    NaN counts as NULL. Values are counted before the shuffle, so a value that
    most rows share is no burden on one task. Empty tables have a row per
    column too.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = [_cells(name, df, converted.get(name, {})) for name, df in tables.items()]
    every = cells[0]
    for more in cells[1:]:
        every = every.unionByName(more)
    values = every.groupBy(*every.columns).agg(F.count(F.lit(1)).alias("n"))

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    known = F.col("value").isNotNull()
    found = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        rows(~known).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(known, F.col("n"))).alias("top_rows"),
        rows(F.col("padded")).alias("padded_rows"),
        rows(F.col("lost")).alias("lost_rows"),
    )
    listed = [(name, c) for name, df in tables.items() for c in df.columns]
    out = spark.createDataFrame(listed, "table_name string, column_name string").join(found, ["table_name", "column_name"], "left")
    return out.fillna(0)
