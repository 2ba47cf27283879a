"""SpotSigs fingerprints: chains of content words after common words.

Common words such as articles mark natural text. Each one opens a signature:
itself and the content words that follow it. A document's fingerprint is the
set of its signatures, so shared prose gives shared signatures wherever it
stands in the document. Two fingerprints are compared by Jaccard similarity.
Set sizes alone bound it, so fingerprints are dealt into partitions by length,
and only those of one partition or the next meet.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import frees_memory, mix, slices, text_hashes, words_of
from strata.llm.near_dup import PERCENT, rarest, slot_counts
from strata.llm.storage import stored
from strata.session import ship_package

#: Common words that open a chain, in English, German, French and Spanish.
ANCHORS = frozenset(
    "the a an is was of and to in for that der die das und ist von zu ein eine le la les de des et est un une que el los las y es en".split()
)
CHAIN = 2
MARKS = ".,;:!?\"'()[]{}*#%&$|<>-_"


def signatures(texts: pa.Array, chain: int = CHAIN) -> list[np.ndarray]:
    """Sorted distinct 32-bit signatures of each text.

    One word in eight, picked by its hash, opens chains too, so that text
    without any listed word has signatures. A text too short for a chain has
    one signature of all its words; a text without words has none.
    """
    words = words_of(texts)
    plain = [w.strip(MARKS).lower() or w for w in words.vocabulary]
    hashes = mix(text_hashes(plain))
    common = np.fromiter((w in ANCHORS for w in plain), bool, len(plain))
    opens = common | (hashes >> np.uint64(61) == 0)
    sequence, content = hashes[words.codes], ~common[words.codes]
    at = np.flatnonzero(opens[words.codes])
    places = np.flatnonzero(content)
    following = np.cumsum(content)[at]  # content words up to the anchor
    text = np.searchsorted(words.starts, at, side="right") - 1
    ends = words.starts[text + 1]
    whole = following + chain <= len(places)
    at, following, text, ends = at[whole], following[whole], text[whole], ends[whole]
    if len(at):
        whole = places[following + chain - 1] < ends
        at, following, text = at[whole], following[whole], text[whole]
    value = mix(sequence[at])
    for k in range(chain):
        value = mix(value + sequence[places[following + k]])
    pairs = np.unique(text.astype(np.uint64) << np.uint64(32) | value >> np.uint64(32))
    edges = np.searchsorted(pairs >> np.uint64(32), np.arange(len(texts) + 1, dtype=np.uint64))
    out = []
    for i in range(len(texts)):
        own = (pairs[edges[i] : edges[i + 1]] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        if not len(own) and words.starts[i] < words.starts[i + 1]:
            value = np.zeros(1, np.uint64)
            for h in sequence[words.starts[i] : words.starts[i + 1]]:
                value = mix(value + h)
            own = (value >> np.uint64(32)).astype(np.uint32)
        out.append(own)
    return out


def encode(own: np.ndarray) -> str:
    """A fingerprint as text: its sorted signatures in base64."""
    return base64.b64encode(own.astype("<u4").tobytes()).decode("ascii")


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, or 0 once their set sizes show
    that it is below ``least``. Two empty ones are alike."""
    few, many = sorted((len(a), len(b)))
    if not many:
        return 1.0
    if few < least * many or not few:
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(a) + len(b) - shared)


def fingerprint(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and fingerprint of every text; null counts as empty."""
    ship_package(docs.sparkSession)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text")
            prints = [encode(s) for s in signatures(texts)]
            sizes = [len(t or "") for t in texts.to_pylist()]
            yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.string())], names=["doc_id", "n_chars", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(marked, "doc_id long, n_chars long, fingerprint string")


def length_partition(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Partition of fingerprints by length, such that two of which one has
    ``percent`` of the other's length are at most one partition apart."""
    return np.floor(np.log(sizes) / np.log(100 / percent) + 1e-9).astype(np.int32)


def alike(prints: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of different fingerprints that share ``percent`` (below 100) of
    their union: class_a, class_b and likeness.

    Documents with one fingerprint form a class, named by the md5 of that
    fingerprint, and are compared as one. Within a partition only classes that
    share one of their rarest signatures meet, so no pair is missed. Texts
    without a word have no signature and are alike to none; null fingerprints
    are left out.
    """
    ship_package(prints.sparkSession)
    named = prints.filter(F.col("fingerprint") != "").select(F.md5("fingerprint").alias("class"), "fingerprint")
    classes = stored(named.groupBy("class").agg(F.first("fingerprint").alias("fingerprint")), "fingerprint-classes")

    @frees_memory
    def wide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [decode(f).astype(np.uint64).tobytes() for f in batch.column("fingerprint").to_pylist()]
            yield pa.record_batch([pa.array(held, pa.binary())], names=["shingles"])

    counts = prints.sparkSession.sparkContext.broadcast(slot_counts(classes.select("fingerprint").mapInArrow(wide, "shingles binary")))

    @frees_memory
    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sets = [decode(f).astype(np.uint64) for f in batch.column("fingerprint").to_pylist()]
                rare = [rarest(s, counts.value, percent) for s in sets]
                owner = np.repeat(np.arange(len(rare)), [len(r) for r in rare])
                size = np.array([len(s) for s in sets])[owner]
                columns = [np.concatenate(rare).view(np.int64), length_partition(size, percent), size, np.concatenate([np.arange(len(r)) for r in rare])]
                yield pa.record_batch([*map(pa.array, columns), batch.column("class").take(pa.array(owner))], names=["signature", "part", "size", "place", "class"])

    rows = stored(classes.mapInArrow(heads, "signature long, part int, size long, place long, class string"), "rare-signatures")
    larger = rows.select("signature", "part", F.col("size").alias("size_b"), F.col("place").alias("place_b"), F.col("class").alias("class_b"))
    smaller = rows.withColumnRenamed("class", "class_a").withColumn("part", F.explode(F.array("part", F.col("part") + 1)))
    size, other = F.col("size"), F.col("size_b")
    met = (
        ((size < other) | ((size == other) & (F.col("class_a") < F.col("class_b"))))
        & (100 * size >= percent * other)
        # What follows the first shared signature must be enough for the overlap.
        & (F.least(size - F.col("place"), other - F.col("place_b")) * (100 + percent) >= percent * (size + other))
    )
    pairs = smaller.join(larger, ["signature", "part"]).filter(met).select("class_a", "class_b").distinct()

    @frees_memory
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch.column(c).to_pylist() for c in ("print_a", "print_b"))
            found = pa.array([likeness(decode(a), decode(b), percent / 100) for a, b in zip(*sides)], pa.float64())
            yield pa.record_batch([batch.column("class_a"), batch.column("class_b"), found], names=["class_a", "class_b", "likeness"])

    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("class").alias(f"class_{side}"), F.col("fingerprint").alias(f"print_{side}")), f"class_{side}")
    return pairs.mapInArrow(compared, "class_a string, class_b string, likeness double").filter(F.col("likeness") >= percent / 100)


def _chains(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt into ranges of doc_id, each range in descending order
    and closed by a guest: the first document of the range after it. Columns:
    part, guest, doc_id, text. Only the ends of the ranges, one row per range,
    pass through the driver."""
    from pyspark.ml.feature import Bucketizer

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Ranges are cut by nearly the id; order and ends go by the id itself.
    rows = rows.withColumns({"key": F.coalesce("doc_id", F.lit(-(2**63))), "at": F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))})
    inner = sorted(set(rows.approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    splits = [float("-inf"), *inner, float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    cut = Bucketizer(splits=splits, inputCol="at", outputCol="part")
    dealt = cut.transform(rows).withColumn("part", F.col("part").cast("int"))
    tops = dealt.groupBy("part").agg(F.max("key").alias("key")).orderBy("part").collect()
    # The top of a range closes the next higher one; the highest, the lowest.
    closes = [(r["key"], tops[(i + 1) % len(tops)]["part"]) for i, r in enumerate(tops)]
    guests = docs.sparkSession.createDataFrame(closes or [(0, 0)], "key long, other int")
    out = dealt.join(F.broadcast(guests), "key", "left")
    homes = F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(F.col("other").alias("part"), F.lit(True).alias("guest")))
    home = F.explode(F.when(F.col("other").isNull(), F.slice(homes, 1, 1)).otherwise(homes)).alias("home")
    out = out.select("doc_id", "text", "key", home).select("home.*", "doc_id", "text", "key")
    order = [F.col("part"), F.col("guest"), F.col("key").desc(), F.col("text")]
    return out.repartition(parts, "part").sortWithinPartitions(*order).drop("key")


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How fingerprints hold up when a text is edited, for every document.

    The edited text has its last third replaced by the beginning of the next
    document in descending doc_id order (after the last, the first). Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: the likeness of the document's fingerprint to
    the edited text's and to the next document's. Rows with equal doc_ids
    follow each other by text, null doc_ids come last.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # part, guest, doc_id, text and signatures still waiting for their successor
        for part in slices(batches, limit=4_000_000):
            texts = part.column("text").to_pylist()
            own = signatures(part.column("text"))
            rows = list(zip(part.column("part").to_pylist(), part.column("guest").to_pylist(), part.column("doc_id").to_pylist(), texts, own))
            pairs = [(a, b) for a, b in zip([last, *rows[:-1]], rows) if a and a[0] == b[0] and not a[1]]
            last = rows[-1]
            edited = [a[3][: len(a[3]) - len(a[3]) // 3] + b[3][: len(a[3]) // 3] for a, b in pairs]
            changed = signatures(pa.array(edited, pa.string()))
            columns = [
                [a[2] for a, _ in pairs],
                [len(a[3]) for a, _ in pairs],
                [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                [encode(a[4]) for a, _ in pairs],
                [encode(c) for c in changed],
                [likeness(a[4], c) for (a, _), c in zip(pairs, changed)],
                [likeness(a[4], b[4]) for a, b in pairs],
            ]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _chains(docs, parts).mapInArrow(compared, schema)
