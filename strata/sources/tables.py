"""Reading tables with a stable row ordinal.

Several rules depend on file order ("the first copy wins", "numbered in
source order"). Spark has no row order, so every file scan adds ``_ord``, a
struct of (file, row index inside the file). It sorts in file order, is
unique per row, survives any split of a file into tasks, and is persisted
with the Bronze and Silver layers so it stays stable afterwards.

The file part is a small integer (the file's rank among the table's files
by path), not the path itself: ordinals travel through every shuffle of the
model, four of them on each sales row, so they are kept to 12 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORD = "_ord"

# Tables with more files than this keep the file path in their ordinal
# instead of broadcasting a path-to-index table.
MAX_INDEXED_FILES = 100_000


def file_ordinal() -> F.Column:
    """``struct(f: file path, r: row index in file)`` for a Parquet scan."""
    return F.struct(
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.row_index").alias("r"),
    )


def read_parquet(spark: SparkSession, path: str, ordinal: bool = True) -> DataFrame:
    """Read a Parquet table, adding ``_ord`` unless it is already stored."""
    df = spark.read.parquet(path)
    if not ordinal or ORD in df.columns:
        return df
    files = len(df.inputFiles())
    if files <= 1:
        return df.select("*", F.struct(F.lit(0).alias("f"), F.col("_metadata.row_index").alias("r")).alias(ORD))
    if files > MAX_INDEXED_FILES:
        return df.select("*", file_ordinal().alias(ORD))
    return with_file_index(df)


def with_file_index(df: DataFrame) -> DataFrame:
    """``_ord`` = (rank of the file by path, row index), for a multi-file scan.

    The distinct paths come from a scan of file metadata only; their table
    has one row per file, so ranking it in one window and broadcasting it
    back is bounded by the file count, which the caller has checked.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row"))
    paths = df.select(F.col("_metadata.file_path").alias("_path")).distinct()
    index = paths.withColumn("_file", (F.row_number().over(Window.orderBy("_path")) - 1).cast("int"))
    out = located.join(F.broadcast(index), "_path")
    return out.select(
        *df.columns, F.struct(F.col("_file").alias("f"), F.col("_row").alias("r")).alias(ORD)
    )


def data_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` other than the row ordinal."""
    return [c for c in df.columns if c != ORD]


def declared_ordinal(*cols: str) -> F.Column:
    """An ordinal from declared columns, for sources without a file order."""
    return F.struct(*[F.col(c) for c in cols])
