"""File sources: CSV, JSON (three layouts) and XML, every value as text.

Each reader adds ``_ord`` = (file path, block start, sequence), which sorts
in file order: splits of one file are ordered by their start offset, and
rows inside a split by a per-task increasing id. Column names come from the
files; ``columns`` only fixes the output order of known columns (extra
columns follow in the order found). A missing path is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import null_if_missing
from strata.sources.tables import ORD


def stream_ordinal() -> F.Column:
    return F.struct(
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.file_block_start").alias("b"),
        F.monotonically_increasing_id().alias("r"),
    )


def _ordered(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    names = [c for c in df.columns if c != ORD]
    if columns:
        names = [c for c in columns if c in names] + [c for c in names if c not in columns]
    return df.select(*names, ORD)


def read_csv(
    spark: SparkSession, paths: str | list[str], columns: Sequence[str] | None = None, quoted_breaks: bool = True
) -> DataFrame:
    """CSV with a header row; every value text, missing-value tokens NULL.

    Quoted fields may hold commas, doubled quotes and line breaks, so files
    are parsed whole (``multiLine``); parallelism comes from the file count.
    Without ``quoted_breaks`` no field holds a line break, and large files
    split over tasks. Padding, case and leading zeros are kept.
    """
    df = (
        spark.read.options(
            header="true",
            inferSchema="false",
            multiLine=str(quoted_breaks).lower(),
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            mode="FAILFAST",
        )
        .csv(paths)
        .select("*", stream_ordinal().alias(ORD))
    )
    df = df.select(*[null_if_missing(c).alias(c) for c in df.columns if c != ORD], ORD)
    return _ordered(df, columns)


def read_json_records(spark: SparkSession, paths: str | list[str], columns: Sequence[str] | None = None) -> DataFrame:
    """JSON documents holding an array of records (one row per element)."""
    df = spark.read.options(multiLine="true", primitivesAsString="true", mode="FAILFAST").json(paths)
    return _ordered(df.select("*", stream_ordinal().alias(ORD)), columns)


def read_json_lines(spark: SparkSession, paths: str | list[str], columns: Sequence[str] | None = None) -> DataFrame:
    """JSON Lines: one record per line; files split across tasks."""
    df = spark.read.options(primitivesAsString="true", mode="FAILFAST").json(paths)
    return _ordered(df.select("*", stream_ordinal().alias(ORD)), columns)


_COLUMN_LAYOUT = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))


def read_json_columns(spark: SparkSession, paths: str | list[str], columns: Sequence[str] | None = None) -> DataFrame:
    """JSON documents of the form {column: {row position: value}}.

    Each document is one record and is parsed in one task; its cells are
    exploded to (position, column, value) and pivoted back to rows, so the
    pivot is a distributed aggregation by (file, position).
    """
    docs = spark.read.option("wholetext", "true").text(paths).select(
        F.col("_metadata.file_path").alias("_file"), F.from_json("value", _COLUMN_LAYOUT).alias("_doc")
    )
    cells = docs.select("_file", F.explode("_doc").alias("_col", "_cells")).select(
        "_file", "_col", F.explode("_cells").alias("_pos", "_value")
    )
    names = list(columns) if columns else [r["_col"] for r in cells.select("_col").distinct().orderBy("_col").collect()]
    rows = (
        cells.groupBy("_file", F.col("_pos").cast("bigint").alias("_pos"))
        .pivot("_col", names)
        .agg(F.first("_value"))
    )
    out = rows.select(
        *[F.col(c) for c in names],
        F.struct(F.col("_file").alias("f"), F.lit(0).cast("bigint").alias("b"), F.col("_pos").alias("r")).alias(ORD),
    )
    return out


def read_xml(
    spark: SparkSession, paths: str | list[str], row_tag: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Flat XML: each ``row_tag`` element is a row, its child elements text
    columns. Surrounding spaces are kept; missing-value tokens become NULL."""
    df = (
        spark.read.format("xml")
        .options(
            rowTag=row_tag,
            inferSchema="false",
            ignoreSurroundingSpaces="false",
            attributePrefix="",
            mode="FAILFAST",
        )
        .load(paths)
    )
    df = df.select("*", stream_ordinal().alias(ORD))
    df = df.select(*[null_if_missing(F.col(c).cast("string")).alias(c) for c in df.columns if c != ORD], ORD)
    return _ordered(df, columns)
