"""Pick documents that resemble a target collection, by importance resampling.

Texts are bags of hashed word n-grams. How much more frequent a bucket is in
the target than in the corpus is its gain; a document's weight is the sum of
the gains of its n-grams. Gumbel noise on top of the weights turns "take the
highest" into drawing without replacement in proportion to the importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import plain_words, slices
from strata.llm.storage import stored
from strata.llm.tokens import binary_array
from strata.operators.rows import with_positions
from strata.session import ship_package

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

#: Runs of one, two and three whole words in a text with single spaces.
SCANS = [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % more) for more in range(3)]


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to three consecutive words."""
    text = b" ".join(words)
    hashes = (crc32(run[0]) for scan in SCANS for run in scan.finditer(text, overlapped=True))
    count = sum(max(len(words) - more, 0) for more in range(3))
    return (np.fromiter(hashes, np.uint32, count) % BUCKETS).astype(np.uint16)


def hashed_features(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and buckets (16-bit numbers) of every text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = [plain_words(text or b"") for text in part.column("text").cast(pa.binary()).to_pylist()]
            found = [feature_buckets(w) for w in words]
            held = binary_array(np.concatenate(found), np.concatenate([[0], np.cumsum([len(f) for f in found])]))
            yield pa.record_batch([part.column("doc_id"), pa.array([len(w) for w in words], pa.int64()), held], names=["doc_id", "n_words", "buckets"])

    return docs.mapInArrow(hashed, "doc_id long, n_words long, buckets binary")


def bucket_counts(features: DataFrame) -> np.ndarray:
    """Features in each bucket over all texts; one number per bucket reaches
    the driver, whatever the size of the table."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for held in batch.column("buckets"):
                seen += np.bincount(np.frombuffer(held.as_buffer(), np.uint16), minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(seen)], names=["bucket", "n"])

    found = features.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that is fixed by seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(float(2**32)))))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those like ``target``.

    ``docs`` needs doc_id and text, ``target`` text; other columns are
    ignored. Returns doc_id, n_words, n_features, weight, score and rank for
    every document. Only documents with ``LEAST_WORDS`` words take part; rank
    is 1 for the highest score, ties go to the smaller doc_id (a null one
    first), and it is null for documents that are not drawn. Null and empty
    texts have no feature and weight 0. Repeated rows are documents of their
    own. An empty target weighs rare n-grams more; an empty table gives no row.
    """
    ship_package(docs.sparkSession)
    features = stored(hashed_features(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")), "features")
    wanted = hashed_features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(held.as_buffer(), np.uint16) for held in batch.column("buckets")]
            numbers = [[len(f) for f in found], [int(gains[f].sum()) for f in found]]
            yield pa.record_batch([*batch.columns[:2], *(pa.array(n, pa.int64()) for n in numbers)], names=["doc_id", "n_words", "n_features", "weight"])

    rows = features.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")
    rows = stored(rows.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "weights")
    takes_part = F.col("n_words") >= LEAST_WORDS
    drawn = rows.filter(takes_part).count() * percent // 100
    order = [F.desc("score"), F.asc("doc_id"), F.asc("n_words"), F.asc("weight")]
    placed = with_positions(rows.filter(takes_part), order, "rank")
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.unionByName(rows.filter(~takes_part).withColumn("rank", F.lit(None).cast("long")))
