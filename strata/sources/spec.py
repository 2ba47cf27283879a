"""Where a table comes from: files of some format, or a table in a database.

``read_source`` picks the reader. Rows get their place in the source only
after they are stored (``with_source_order``): the place of text rows takes a
small table of file parts, and that of database rows takes a sort, and both are
cheaper on Parquet than on the source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.rows import with_positions
from strata.sources import files
from strata.sources.jdbc import read_by_text_key
from strata.sources.tables import ORD, read_parquet
from strata.sinks.writers import read_jdbc

READERS = {
    "csv": files.read_csv,
    "json_lines": files.read_json_lines,
    "json_records": files.read_json_records,
    "json_columns": files.read_json_columns,
}


@dataclass(frozen=True)
class FileSource:
    """Files at ``path`` (a folder, a file or a pattern). ``format`` is csv,
    csv_plain (no line break inside a field, so that large files split),
    json_lines, json_records, json_columns, xml or parquet; ``row_tag`` names
    the row elements of XML files."""

    format: str
    path: str
    row_tag: str = "row"


@dataclass(frozen=True)
class DatabaseSource:
    """A whole database table, read in up to ``parts`` pieces by its text
    column ``split_key``, or through one connection without one."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    split_key: str | None = None
    parts: int = 16


Source = FileSource | DatabaseSource


def read_source(spark: SparkSession, source: Source, columns: Sequence[str] | None = None) -> DataFrame:
    """The table as its format's reader gives it; a missing source is an error."""
    if isinstance(source, DatabaseSource):
        if source.split_key:
            return read_by_text_key(spark, source.url, source.table, source.split_key, source.parts, source.properties)
        return read_jdbc(spark, source.url, source.table, source.properties)
    if source.format == "parquet":
        return read_parquet(spark, source.path)
    if source.format == "xml":
        return files.read_xml(spark, source.path, source.row_tag, columns)
    if source.format == "csv_plain":
        return files.read_csv(spark, source.path, columns, quoted_breaks=False)
    if source.format not in READERS:
        raise ValueError(f"unknown format {source.format}")
    return READERS[source.format](spark, source.path, columns)


def with_source_order(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """``df`` with the row ordinal that tables read from Parquet have.

    Rows of text files are numbered by file part (one small row each in a
    broadcast table) and place in the part. Database rows have no order of
    their own; they are sorted by all columns but ``ignore``, NULLs last.
    """
    if ORD not in df.columns:
        order = [F.col(c).asc_nulls_last() for c in df.columns if c not in ignore]
        placed = with_positions(df, order, "_place")
        return placed.withColumn(ORD, F.struct(F.lit(0).alias("f"), F.col("_place").alias("r"))).drop("_place")
    if "b" not in df.schema[ORD].dataType.names:
        return df
    file, block = F.col(f"{ORD}.f"), F.col(f"{ORD}.b")
    parts = df.select(file.alias("_file"), block.alias("_block")).distinct()
    parts = parts.withColumn("_part", F.row_number().over(Window.orderBy("_file", "_block")))
    out = df.join(F.broadcast(parts), (file == F.col("_file")) & (block == F.col("_block")))
    return out.withColumn(ORD, F.struct(F.col("_part").alias("f"), F.col(f"{ORD}.r").alias("r"))).drop("_file", "_block", "_part")
