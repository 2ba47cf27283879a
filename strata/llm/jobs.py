"""Jobs that apply the text operators to a folder of corpus tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (text) and ``embeddings``
(vec_id, embedding) as Parquet. Every job works on all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    fingerprints,
    language,
    licenses,
    line_dedup,
    mixing,
    near_dup,
    packing,
    quality_model,
    quality_rules,
    resampling,
    token_files,
    toxicity,
    whitening,
)
from strata.llm.storage import new_folder

#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Probability of a fair grade from which a document is kept.
FAIR = 0.5
#: Directions that whitened embeddings keep.
DIRECTIONS = 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels"), _fold(3) != 1)
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    predicted = (F.col("toxicity") >= TOXIC).cast("int").alias("predicted")
    return toxicity.score(docs, model).select("doc_id", held_out, F.col("toxicity").alias("score"), predicted)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packing.placements(packing.pack_documents(_table(spark, folder, "documents")))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document. Grades: 0 for poor text, 1 for good
    text that is toxic, 2 for good text; kept means probably 1 or more."""
    labels = _table(spark, folder, "labels")
    ratings = labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rated = quality_model.rate(docs, quality_model.fit(docs, ratings, _fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    return rated.select("doc_id", held_out, "expected_grade", "tail_probability", (F.col("tail_probability") >= FAIR).alias("kept"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs, _fold(4) != 2)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out, "lang_pred", "score", "languages")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether they are ordinary."""
    out = quality_rules.judge(_table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return out.select("doc_id", *counts, "base_failed", "kept", "distance")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how they stand an edit."""
    return fingerprints.edit_resistance(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dup.near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe what they hold."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mixture_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes of every document."""
    plan = mixing.allocate(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or holds the notice of."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    words, named = F.col("places.word"), F.col("places.label")

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.concat(named, "licenses")).alias("labels"),
        "score",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the widest directions, one row per direction, with
    the variance that the direction explains."""
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    result = whitening.whiten(_table(spark, folder, "embeddings"), DIRECTIONS)
    if result is None:
        return spark.createDataFrame([], schema)
    explained = F.array(*(F.lit(float(v) / result.total_variance) for v in result.variances))
    rows = result.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(result.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(whitening.identity_error(result)).alias("identity_error"),
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts."""
    drawn = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
