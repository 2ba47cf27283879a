"""Intermediate tables and model files of the text operators.

Everything an operator keeps between two jobs is a Parquet table in a new
folder under ``spark.checkpoint.dir``, which all machines share: a lost
executor costs its running tasks only, and no later job recomputes what
came before.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder; a temporary one where none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"file://{tempfile.mkdtemp(prefix='strata-')}"
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/strata/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once and return the written table."""
    path = new_folder(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_bytes(path: str | None) -> str:
    """The tokenizer's JSON text; ``path`` may be a file or a folder, and
    defaults to the folder that TOKENIZER_DIR names."""
    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def widened(df: DataFrame, **kinds: object) -> StructType:
    """The schema of ``df`` with further columns of the given types."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in kinds.items())])
