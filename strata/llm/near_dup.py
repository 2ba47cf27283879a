"""Near-duplicate documents by HyperMinHash banding and exact confirmation.

A document is its set of distinct word shingles. Shingles are dealt to
buckets by hash; each bucket keeps a compressed register of its smallest
value: the number of leading zeros and a few mantissa bits. Documents that
share a band of registers meet. First each is compared with one leader of the
band, the document that meets most others, so large groups of copies cost one
comparison per member. Then very likely pairs that met and are not connected
yet are settled, and last all documents that met others outside their group:
these are paired if they share one of their rarest shingles. The register match
rate, corrected for chance collisions, rules out most pairs; the rest are
compared on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import frees_memory, mix, slices, text_hashes, words_of
from strata.llm.storage import stored
from strata.llm.tokens import binary_array
from strata.session import ship_package

SHINGLE_WORDS = 5
PERCENT = 80
BUCKETS = 128
ROWS = 4
MANTISSA_BITS = 10
#: Standard deviations by which an estimate may fall short of the limit.
SLACK = 6.0
#: The estimate never rules out pairs with a smaller set.
ESTIMATE_FROM = 64
#: Estimate from which open pairs are compared at once. Many documents that are
#: less alike can meet under one key, as copies of a form do; pairing them all
#: would cost the square of their number.
VERY_LIKELY = 0.85
#: Documents under one key that a single task compares with each other; more
#: are compared by their rarest shingles only.
CROWD = 500
#: Shingles are counted in so many hash slots, as a power of two.
SLOT_BITS = 18
#: Pairs that are held in memory at once.
PAIRS = 1 << 16

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles. A text with
    fewer words has its whole word sequence as one; no words, no shingle."""
    words = words_of(texts)
    hashes = mix(text_hashes([w.translate(UPPER) for w in words.vocabulary]))[words.codes]
    count = max(len(hashes) - size + 1, 0)
    runs = np.zeros(count, np.uint64)
    for k in range(size):
        runs = mix(runs + hashes[k : k + count])
    out = []
    for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            whole = np.zeros(min(b - a, 1), np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole + h)
            out.append(whole)
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of one set. Empty buckets borrow from the next
    bucket in an order of their own, so that small sets fill all registers."""
    bits = np.uint64(64 - 7)
    bucket = (shingles >> bits).astype(np.int64)
    value = mix(shingles)
    least = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    # Sorted hashes are grouped by bucket already.
    first = np.flatnonzero(np.concatenate([[True], np.diff(bucket) > 0]))
    least[bucket[first]] = np.minimum.reduceat(value, first)
    filled = np.zeros(BUCKETS, bool)
    filled[bucket[first]] = True
    zeros = 63 - np.floor(np.log2(np.maximum(least, 1).astype(np.float64))).astype(np.int64)
    zeros = np.clip(zeros, 0, 63 - MANTISSA_BITS)
    mantissa = (least << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    packed = (zeros << MANTISSA_BITS | mantissa.astype(np.int64)).astype(np.uint16)
    empty = np.flatnonzero(~filled)
    for attempt in range(BORROWS.shape[1]):
        if not len(empty):
            break
        source = BORROWS[empty, attempt]
        ready = filled[source]
        packed[empty[ready]] = packed[source[ready]] ^ np.uint16(attempt + 1)
        empty = empty[~ready]
    return packed


#: Where each empty bucket looks for a value: a fixed shuffle of all buckets.
BORROWS = np.stack([np.argsort(mix(np.arange(BUCKETS, dtype=np.uint64) + np.uint64(1000 * i + 7)), kind="stable") for i in range(BUCKETS)])


def band_keys(packed: np.ndarray) -> np.ndarray:
    """Keys under which documents meet, one for each band of registers."""
    rows = packed.reshape(-1, BUCKETS // ROWS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BUCKETS // ROWS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k] + np.uint64(1))
    return keys


def similarity_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of register rows, less the chance collisions that
    short registers add: the mantissa agrees by luck in 2**-MANTISSA_BITS and
    the zeros with it in about a third of these."""
    luck = 2.0**-MANTISSA_BITS / 3
    return np.clip(((a == b).mean(axis=1) - luck) / (1 - luck), 0, 1)


def likely(estimate: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` shingles with this estimate can share
    ``percent`` of their union. Small sets leave buckets empty; a value that
    several registers borrow counts for fewer independent ones."""
    limit, most = percent / 100, np.maximum(a, b)
    filled = BUCKETS * -np.expm1(-np.maximum(most, 1) / BUCKETS)
    registers = BUCKETS**2 / (BUCKETS**2 / filled + BUCKETS - filled)
    near = estimate >= limit - SLACK * np.sqrt(limit * (1 - limit) / registers)
    return (100 * np.minimum(a, b) >= percent * most) & (near | (np.minimum(a, b) < ESTIMATE_FROM))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the whole set, and registers."""

    @frees_memory
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"), size)
            low = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
            high = [int(mix(s ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            rows = np.concatenate([registers(s) if len(s) else np.zeros(BUCKETS, np.uint16) for s in sets])
            columns = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low), pa.array(high)]
            held = binary_array(rows, np.arange(len(sets) + 1) * BUCKETS)
            yield pa.record_batch([*columns, held], names=["doc_id", "n_shingles", "low", "high", "registers"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, low long, high long, registers binary")


def _register_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def _meetings(sets: DataFrame) -> DataFrame:
    """(doc_id, key) for every key of every set."""

    @frees_memory
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = band_keys(_register_rows(batch.column("registers"))).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
                yield pa.record_batch([batch.column("doc_id"), lists], names=["doc_id", "keys"])

    lists = sets.select("doc_id", "registers").mapInArrow(keyed, "doc_id long, keys array<long>")
    return lists.select("doc_id", F.explode("keys").alias("key"))


def _likely(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose estimated similarity does not rule them out."""

    @frees_memory
    def pruned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                estimate = similarity_estimate(*(_register_rows(batch.column(c)) for c in ("registers", "other_registers")))
                keep = likely(estimate, batch.column("n_shingles").to_numpy(), batch.column("other_n").to_numpy(), percent)
                yield batch.select(["doc_id", "other"]).filter(pa.array(keep))

    return pairs.mapInArrow(pruned, "doc_id long, other long")


def _open(members: DataFrame, *key: str) -> DataFrame:
    """Members of the keys under which several components meet, and how many."""
    groups = members.groupBy(*key).agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.count(F.lit(1)).alias("members"))
    return members.join(groups.filter("low < high").drop("low", "high"), list(key))


def slot_counts(sets: DataFrame) -> np.ndarray:
    """About how many of the sets hold a shingle, by hash slot."""

    @frees_memory
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for held in batch.column("shingles"):
                seen += np.bincount(_slot(np.frombuffer(held.as_buffer(), np.uint64)), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(used), pa.array(seen[used])], names=["slot", "n"])

    found = sets.select("shingles").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, rarest first: as many as two sets must
    have one in common of if they share ``percent`` of their union."""
    order = np.lexsort((shingles, counts[_slot(shingles)]))
    return shingles[order[: len(shingles) - -(-percent * len(shingles) // 100) + 1]]


def prefix_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that may share ``percent`` of
    their union, by an exact prefix filter.

    ``sets`` has doc_id, component_id and shingles. All sets are sorted from
    rare to common shingles. The first shingle that two similar sets share
    stands near the start of both: what follows it must be enough for the
    overlap. Copies of one text with edits of their own have their edits there,
    and do not meet. Where one component holds most sets with a shingle, only
    the others are paired with it.
    """
    counts = sets.sparkSession.sparkContext.broadcast(slot_counts(sets))

    @frees_memory
    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [np.frombuffer(held.as_buffer(), np.uint64) for held in batch.column("shingles")]
                rare = [rarest(s, counts.value, percent) for s in found]
                owner = np.repeat(np.arange(len(rare)), [len(r) for r in rare])
                size = np.array([len(s) for s in found])[owner]
                place = np.concatenate([np.arange(len(r)) for r in rare])
                columns = [pa.array(np.concatenate(rare).view(np.int64)), pa.array(size), pa.array(place)]
                yield pa.record_batch([*columns, *batch.select(["doc_id", "component_id"]).take(pa.array(owner)).columns], names=["shingle", "size", "place", "doc_id", "component_id"])

    rows = stored(sets.mapInArrow(heads, "shingle long, size long, place long, doc_id long, component_id long"), "rare-shingles")
    held = rows.groupBy("shingle", "component_id").agg(F.count(F.lit(1)).alias("n"))
    main = held.groupBy("shingle").agg(F.max_by("component_id", "n").alias("main"), F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    rows = rows.join(main.drop("parts"), "shingle").withColumn("aside", F.col("component_id") != F.col("main")).drop("main")
    # A similar set that is no smaller leaves less room before the first match.
    small = rows.filter(F.col("place") * (100 + percent) <= F.col("size") * (100 - percent))
    large = rows.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("size", "place", "doc_id", "component_id", "aside")))
    size, other = F.col("size"), F.col("other_size")
    met = (
        (F.col("component_id") != F.col("other_component_id"))
        & ((size < other) | ((size == other) & (F.col("doc_id") < F.col("other_doc_id"))))
        & (100 * size >= percent * other)
        & (F.least(size - F.col("place"), other - F.col("other_place")) * (100 + percent) >= percent * (size + other))
    )
    pairs = small.filter("aside").join(large, "shingle").filter(met)
    pairs = pairs.unionByName(small.filter("not aside").join(large.filter("other_aside"), "shingle").filter(met))
    return pairs.select(F.least("doc_id", "other_doc_id").alias("doc_id"), F.greatest("doc_id", "other_doc_id").alias("other")).distinct()


def _open_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Very likely pairs of documents that meet under a key of at most CROWD
    documents and are in different components. ``members`` has key, doc_id and
    component_id."""
    groups = _open(members, "key").filter(F.col("members") <= CROWD).drop("members")
    rows = groups.join(sets.select("doc_id", "n_shingles", "registers"), "doc_id").repartition("key").sortWithinPartitions("key")

    def compared(table: pa.Table, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        key, doc, component, n = (table.column(c).to_numpy() for c in ("key", "doc_id", "component_id", "n_shingles"))
        packed = _register_rows(table.column("registers"))
        keys = band_keys(packed)
        band = (keys.view(np.int64) == key[:, None]).argmax(axis=1)
        bands = np.arange(keys.shape[1])
        partners = ends - np.arange(len(ends)) - 1
        total = np.concatenate([[0], np.cumsum(partners)])
        at = 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS, "right")) - 1)
            a = np.repeat(np.arange(at, to), partners[at:to])
            b = a + 1 + np.arange(len(a)) - (total[a] - total[at])
            keep = component[a] != component[b]
            a, b = a[keep], b[keep]
            # A pair that meets under several keys counts under the first.
            keep = ((keys[a] == keys[b]) & (bands <= band[a][:, None])).sum(axis=1) == 1
            a, b = a[keep], b[keep]
            estimate = similarity_estimate(packed[a], packed[b])
            keep = (estimate >= VERY_LIKELY) & likely(estimate, n[a], n[b], percent)
            x, y = doc[a[keep]], doc[b[keep]]
            yield pa.record_batch([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["doc_id", "other"])
            at = to

    @frees_memory
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            starts = np.concatenate([[0], 1 + np.flatnonzero(np.diff(table.column("key").to_numpy()))])
            # The last group may go on in the next batch.
            ends = np.repeat(starts[1:], np.diff(starts))
            if len(ends):
                yield from compared(table.slice(0, len(ends)), ends)
            held = table.slice(len(ends))
        if held:
            yield from compared(held, np.full(held.num_rows, held.num_rows))

    return rows.mapInArrow(paired, "doc_id long, other long")


def _shingles(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the documents in ``ids``."""

    @frees_memory
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"), size)
            held = binary_array(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
            yield pa.record_batch([part.column("doc_id"), held], names=["doc_id", "shingles"])

    # The ids grow with the corpus, so they are shuffled at every size.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ids.hint("merge"), "doc_id", "left_semi")
    return stored(texts.mapInArrow(full, "doc_id long, shingles binary"), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets share at least ``percent`` of their union."""
    sides = pairs.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("other"), F.col("shingles").alias("theirs")), "other")

    @frees_memory
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles"), batch.column("theirs")):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["doc_id", "other"]).filter(pa.array(keep, pa.bool_()))

    return sides.select("doc_id", "other", "shingles", "theirs").mapInArrow(compared, "doc_id long, other long")


def components(links: DataFrame) -> DataFrame:
    """doc_id and component_id (the smallest doc_id reachable) of linked rows.

    Every node points to its smallest neighbour; nodes follow these pointers
    to their end and merge there, and links inside a merged node vanish. The
    graph at least halves each time. All sums are combined map-side, and each
    step is written to the shared folder.
    """
    edges, found = links.select(F.col("doc_id").alias("a"), F.col("other").alias("b")), None
    while True:
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stored(ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("up")), "pointers")
        while True:
            onward = up.select(F.col("a").alias("up"), F.col("up").alias("far"))
            moved = stored(up.join(onward, "up").select("a", F.col("far").alias("up"), (F.col("far") < F.col("up")).alias("moved")), "pointers")
            up = moved.select("a", "up")
            if moved.filter("moved").isEmpty():
                break
        step = up.select(F.col("a").alias("component_id"), "up")
        if found is None:
            found = up.select(F.col("a").alias("doc_id"), F.col("up").alias("component_id"))
        else:
            found = stored(found.join(step, "component_id", "left").select("doc_id", F.coalesce("up", "component_id").alias("component_id")), "components")
        other = up.select(F.col("a").alias("b"), F.col("up").alias("up_b"))
        merged = edges.join(up, "a").join(other, "b").filter("up <> up_b")
        edges = stored(merged.select(F.least("up", "up_b").alias("a"), F.greatest("up", "up_b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return found


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Two documents are linked when their shingle sets share ``percent`` of
    their union; component_id is the smallest doc_id reachable over links,
    and only that document is kept. Texts that are null or hold no word are
    linked with nothing. A doc_id that occurs in several rows gets one result
    per row; rows with a null doc_id are components of their own.
    """
    ship_package(docs.sparkSession)
    rows = stored(sketches(docs, shingle_words), "sketches")
    named = rows.filter("n_shingles > 0 and doc_id is not null")
    # Equal sets collapse first: one row stands for all of them.
    key = ["n_shingles", "low", "high"]
    sets = stored(named.groupBy(*key).agg(F.min("doc_id").alias("doc_id"), F.min_by("registers", "doc_id").alias("registers")), "distinct-sets")
    met = _meetings(sets)
    shared = met.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = stored(met.join(shared, "key"), "meetings")
    # Of copies that differ from each other more than from their original, the
    # original meets most, and it leads wherever it is.
    ranks = met.groupBy("doc_id").agg(F.sum("n").alias("rank"))
    leaders = met.join(ranks, "doc_id").groupBy("key").agg(F.max(F.struct("rank", "doc_id"))["doc_id"].alias("other"))
    pairs = met.join(leaders, "key").filter("doc_id <> other").select(F.least("doc_id", "other").alias("doc_id"), F.greatest("doc_id", "other").alias("other")).distinct()
    size = sets.select("doc_id", "n_shingles", "registers")
    other = sets.select(F.col("doc_id").alias("other"), F.col("n_shingles").alias("other_n"), F.col("registers").alias("other_registers"))

    def settled(pairs: DataFrame) -> DataFrame:
        found = stored(_likely(pairs.join(size, "doc_id").join(other, "other"), percent), "likely-pairs")
        return stored(_confirmed(found, full, percent), "links")

    full = _shingles(ranks.select("doc_id"), docs, shingle_words)
    links = settled(pairs)
    joined = components(links)

    def members() -> DataFrame:
        """Documents under every key, with their component so far."""
        return met.select("key", "doc_id").join(joined, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))

    found = stored(_confirmed(_open_pairs(members(), sets, percent), full, percent), "links")
    if not found.isEmpty():
        links = links.unionByName(found)
        joined = components(links)
    apart = _open(members(), "key").select("doc_id", "component_id").distinct()
    apart = stored(full.join(apart, "doc_id"), "apart")
    if not apart.isEmpty():
        joined = components(links.unionByName(settled(prefix_pairs(apart, percent))))
    classes = sets.select(*key, "doc_id").join(joined, "doc_id", "left").select(*key, F.coalesce("component_id", "doc_id").alias("component_id"))
    out = rows.select("doc_id", *key).join(classes, key, "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
