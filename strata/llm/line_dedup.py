"""Remove passages that repeat an earlier passage, line by line.

Lines are hashed, and runs of lines with some words form fingerprints. From
every window of lines that holds a passage's worth of words, the smallest
fingerprint is selected. Two equal passages hold equal windows, so they
select the same fingerprint: no repeated passage is missed, though few
fingerprints are kept. Each is joined to its first occurrence, the match is
extended line by line both ways, and the later run is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest as digest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import frees_memory, slices, text_hashes
from strata.llm.storage import stored
from strata.session import ship_package

#: Every repeated run of lines with so many words is found.
PASSAGE_WORDS = 50
#: No run with fewer words is deleted.
LEAST_WORDS = 40

KEY = ["doc_id", "text_key"]


def _run_ends(words: np.ndarray, least: int) -> np.ndarray:
    """For each line, the end of the shortest run from it with ``least``
    words; one more than the number of lines if there is none."""
    total = np.concatenate([[0], np.cumsum(words)])
    return np.searchsorted(total, total[:-1] + least)


def selected(hashes: np.ndarray, words: np.ndarray, least: int = LEAST_WORDS, passage: int = PASSAGE_WORDS) -> tuple[list[int], list[int]]:
    """Fingerprints of one text's lines and the line where each begins."""
    n = len(hashes)
    ends, windows = _run_ends(words, least).tolist(), _run_ends(words, passage).tolist()
    if not n or windows[0] > n:
        return [], []
    # Lines without words are free to join a run; equal runs hash equally.
    values = [digest(hashes[i:e].tobytes()) for i, e in enumerate(ends) if e <= n]
    picks = set()
    for i, window in enumerate(windows):
        if window > n:
            break
        inside = i + 1
        while inside < len(values) and ends[inside] <= window:
            inside += 1
        picks.add(min(range(i, inside), key=values.__getitem__))
    at = sorted(picks)
    return [values[i] for i in at], at


def _lines(docs: DataFrame) -> DataFrame:
    """Line hashes and selected fingerprints of every document."""

    @frees_memory
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, prints, places = [], [], []
            for text in part.column("text").to_pylist():
                lines = text.split("\n")
                own = text_hashes([line.strip() for line in lines])
                found, at = selected(own, np.fromiter((len(line.split()) for line in lines), np.int64, len(lines)))
                hashes.append(own.view(np.int64))
                prints.append(np.array(found, np.uint64).view(np.int64))
                places.append(at)
            columns = [pa.array(hashes, pa.list_(pa.int64())), pa.array(prints, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))]
            yield pa.record_batch([*(part.column(k) for k in KEY), *columns], names=[*KEY, "lines", "prints", "places"])

    return docs.mapInArrow(hashed, "doc_id long, text_key long, lines array<long>, prints array<long>, places array<int>")


def _runs(matches: DataFrame) -> DataFrame:
    """Each match grown to the longest equal run of lines, as first and last
    line of the later copy."""

    @frees_memory
    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(c) for c in ("lines", "first_lines", "shift", "at", *KEY))):
                own, first = (np.asarray(x.values) for x in row[:2])
                shift, places = row[2].as_py(), row[3].as_py()
                low, high = max(0, shift), min(len(own), len(first) + shift)
                same = own[low:high] == first[low - shift : high - shift]
                breaks = np.concatenate([[-1], np.flatnonzero(~same), [len(same)]]) + low
                for k in {int(np.searchsorted(breaks, p)) for p in places}:
                    rows.append((row[4].as_py(), row[5].as_py(), int(breaks[k - 1]) + 1, int(breaks[k]) - 1))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=[*KEY, "first", "last"])

    columns = ["lines", "first_lines", "shift", "at", *KEY]
    return matches.select(*columns).mapInArrow(grown, "doc_id long, text_key long, first long, last long")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and runs (first and last line) of all passages that
    repeat an earlier one. Earlier means a smaller (doc_id, text_key), or
    further up in the same text."""
    lines = stored(_lines(docs), "lines").dropDuplicates(KEY)
    prints = lines.select(*KEY, F.explode(F.arrays_zip("prints", "places")).alias("p")).select(*KEY, F.col("p.prints").alias("print"), F.col("p.places").alias("place"))
    # One row per fingerprint, combined before the shuffle: a passage that
    # every document holds is no burden on one task.
    origin = F.min(F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("rank"), "text_key", "place", "doc_id"))
    firsts = prints.groupBy("print").agg(origin.alias("o"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    matches = prints.join(firsts.select("print", "o"), "print")
    same_text = F.col("doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("text_key") == F.col("o.text_key"))
    matches = matches.filter(~(same_text & (F.col("place") == F.col("o.place"))))
    origin_key = [F.col("o.doc_id").alias("first_id"), F.col("o.text_key").alias("first_key")]
    matches = matches.select(*KEY, *origin_key, (F.col("place") - F.col("o.place")).alias("shift"), "place")
    matches = matches.groupBy(*KEY, "first_id", "first_key", "shift").agg(F.collect_set("place").alias("at"))
    own = lines.select(F.col("doc_id").alias("i"), F.col("text_key").alias("k"), "lines")
    first = own.withColumnRenamed("lines", "first_lines")
    matches = matches.join(own, F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("k"))).drop("i", "k")
    matches = matches.join(first, F.col("first_id").eqNullSafe(F.col("i")) & (F.col("first_key") == F.col("k"))).drop("i", "k")
    return _runs(matches).groupBy(*KEY).agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every later copy of a repeated passage deleted from
    ``text``, and removed_lines, the number of lines deleted.

    The first copy in doc_id order stays. Lines are compared without white
    space at their ends; null and empty texts pass unchanged, and so do rows
    that equal another in doc_id and text, which are one document here. A
    column n_chars is brought up to date. An input column removed_lines is
    replaced.
    """
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c != "removed_lines"]
    # Other columns travel in one struct, where no name can clash.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.struct(*(c for c in names if c != "text")).alias("row"))
    texts = keyed.filter("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text_key", "text")
    runs = stored(repeated_runs(texts), "runs").select(F.col("doc_id").alias("run_id"), F.col("text_key").alias("run_key"), "runs")
    # The runs grow with the corpus, so they are shuffled at every size.
    out = keyed.join(runs.hint("merge"), F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("text_key") == F.col("run_key")), "left")
    lines = F.split("text", "\n")

    def stays(line, number):
        return ~F.exists("runs", lambda run: number.between(run["first"], run["last"]))

    out = out.withColumn("left", F.when(F.col("runs").isNotNull(), F.filter(lines, stays)))
    out = out.withColumn("removed_lines", F.coalesce(F.size(lines) - F.size("left"), F.lit(0)))
    out = out.withColumn("text", F.coalesce(F.array_join("left", "\n"), "text"))
    own = {c: F.col("text") if c == "text" else F.col("row")[c] for c in names}
    if "n_chars" in names:
        own["n_chars"] = F.when(F.col("runs").isNotNull(), F.length("text")).otherwise(own["n_chars"])
    return out.select(*(value.alias(c) for c, value in own.items()), "removed_lines")
