"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder): the documents that the stage before
it kept, and the folder of corpus tables. Its result is written as Parquet
and read again as the next stage's input, so a lost machine never costs more
than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import line_dedup, mixing, near_dup, packing, toxicity
from strata.llm.jobs import TOXIC
from strata.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject toxic documents, as learned from all labels in the folder."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    return toxicity.score(docs, model).filter(F.col("toxicity") < TOXIC).drop("toxicity")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document holds. Documents of which no
    word is left were copies throughout and go."""
    out = line_dedup.remove_repeated_lines(docs)
    return out.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("removed_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Of several rows
    with one doc_id, all stay if their document stays."""
    groups = near_dup.near_duplicates(docs)
    gone = groups.filter("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
