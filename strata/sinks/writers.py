"""Sinks: Parquet layers, reject sets as CSV, JDBC tables, run audit records.

Writes count their rows with an ``Observation`` while writing, so no second
pass over the data is needed for the numbers a run reports.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import ORD

# Rows per JDBC insert batch.
JDBC_BATCH_ROWS = 20_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_counted(df: DataFrame, writer) -> int:
    """Run ``writer(observed_df)`` and return the number of rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    writer(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def write_parquet(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at ``path`` with ``df``; returns rows written."""
    return write_counted(df, lambda d: d.write.mode("overwrite").option("compression", "zstd").parquet(path))


# Independent table writes submitted at once; Spark interleaves their tasks.
CONCURRENT_WRITES = 4


def run_concurrently(tasks: dict[str, Callable[[], object]], workers: int = CONCURRENT_WRITES) -> dict[str, object]:
    """Run independent Spark actions from a few threads and collect results.

    Each table of a layer is its own job; small tables leave most executor
    slots idle, so submitting several jobs together keeps the cluster busy.
    The first failure is raised after the others finish.
    """
    if len(tasks) <= 1 or workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def write_layer(tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Write each table to ``root/<name>``, replacing the last run's data."""
    base = root.rstrip("/")
    return run_concurrently(
        {name: (lambda df=df, name=name: write_parquet(df, f"{base}/{name}")) for name, df in tables.items()}
    )


CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "compression": "gzip",
}


def write_rejects(rejects: DataFrame, path: str, reason_col: str = "reject_reason") -> int:
    """Write rejected rows as gzipped CSV, one folder per reason, replacing all
    earlier reject sets of the table. Values keep padding, quotes (doubled)
    and line breaks; the row ordinal is not written. An empty frame leaves
    no files behind. Returns rows written."""
    data = rejects.drop(ORD)
    return write_counted(
        data,
        lambda d: d.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).partitionBy(reason_col).csv(path),
    )


def read_rejects(spark: SparkSession, path: str, columns: list[str], reason_col: str = "reject_reason") -> DataFrame:
    """Read reject sets written by ``write_rejects``, every value as text.

    ``columns`` are those of the written frame; naming them makes the sets of
    a clean table, which left no files, read as an empty frame."""
    names = [c for c in columns if c not in (ORD, reason_col)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, reason_col]])
    return spark.read.schema(schema).options(header="true", escape='"', multiLine="true").csv(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> int:
    """Drop, recreate and load ``table`` with ``df`` in batches of 20,000 rows."""
    props = dict(properties or {})
    return write_counted(
        df,
        lambda d: d.write.mode("overwrite")
        .option("batchsize", JDBC_BATCH_ROWS)
        .option("truncate", "false")
        .jdbc(url, table, properties=props),
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a whole table; zone-less timestamps come back as ``timestamp_ntz``."""
    return (
        spark.read.options(**(properties or {}))
        .option("preferTimestampNTZ", "true")
        .jdbc(url, table)
    )


RUN_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("records_rejected", T.LongType()),
        T.StructField("gold_tables_created", T.StringType()),
    ]
)


def run_record(
    spark: SparkSession,
    run_id: str,
    pipeline_name: str,
    start_time: dt.datetime,
    end_time: dt.datetime,
    status: str,
    records_processed: int,
    records_rejected: int,
    gold_tables: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """The one-row audit record of a run."""
    row = (
        run_id,
        pipeline_name,
        start_time,
        end_time,
        (end_time - start_time).total_seconds(),
        status,
        int(records_processed),
        int(records_rejected),
        ", ".join(gold_tables),
    )
    return spark.createDataFrame([row], RUN_RECORD_SCHEMA)


def append_run_record(record: DataFrame, path: str) -> None:
    """Append the record to the audit table at ``path``; earlier rows stay."""
    record.write.mode("append").parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Add rows to a database table, which is made if it does not exist."""
    df.write.mode("append").jdbc(url, table, properties=dict(properties or {}))
