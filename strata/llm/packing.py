"""Pack documents into training sequences of a fixed number of tokens.

Hierarchical residual packing. Every task packs the pieces it holds by
best-fit decreasing, a bounded chunk at a time, so token ids are never
shuffled for it. Sequences with next to no free room are final. The others
are few; they are gathered from many tasks into fewer and packed again as
items, each kept whole, until they fit one task or no longer combine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import frees_memory
from strata.llm.storage import stored, tokenizer_bytes
from strata.llm.tokens import binary_array, encoded
from strata.session import ship_package

CAPACITY = 2048
#: A sequence is final when at most this share of it is free.
SPARE = 0.005
#: Tokens that a task packs at a time; it bounds memory, not the result.
CHUNK_TOKENS = 2_000_000
#: Bytes of pieces that a worker remembers, and of texts that it encodes at once.
REMEMBERED = 60_000_000
ENCODED_AT_ONCE = 2_000_000
#: Underfull sequences that one task takes in a later round.
BINS_PER_TASK = 4_000

PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64())])
SCHEMA = pa.schema([("sequence_id", pa.int64()), ("length", pa.int32()), ("pieces", pa.list_(PIECE)), ("ids", pa.binary()), ("final", pa.bool_())])
SPARK_SCHEMA = (
    "sequence_id long, length int, pieces array<struct<doc_id:long,piece:int,start:long,length:long,offset:long>>,"
    " ids binary, final boolean"
)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin
    that still has room. ``open_rooms`` has bit r set if a bin has r free."""
    bins = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, count = 0, 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen = capacity, count
            count += 1
        bins[item] = chosen
        left = room - size
        if left:
            if not by_room[left]:
                open_rooms |= 1 << left
            by_room[left].append(chosen)
    return bins


def _merged(items: pa.RecordBatch, capacity: int, first_id: int, last: bool) -> pa.RecordBatch:
    """Items (rows of SCHEMA) joined into the sequences best_fit gives."""
    bins = best_fit(items.column("length").to_numpy(), capacity)
    order = np.argsort(bins, kind="stable")
    edges = np.concatenate([[0], np.flatnonzero(np.diff(bins[order])) + 1, [len(order)]])
    taken = items.take(pa.array(order))
    lengths = np.concatenate([[0], np.cumsum(taken.column("length").to_numpy(), dtype=np.int64)])
    pieces = taken.column("pieces")
    piece_ends = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())])
    flat = pieces.flatten()
    fields = {f.name: flat.field(f.name) for f in PIECE}
    places = np.cumsum(fields["length"].to_numpy()) - fields["length"].to_numpy()
    per_bin = np.diff(piece_ends[edges])
    fields["offset"] = pa.array(places - np.repeat(lengths[edges[:-1]], per_bin))
    joined = pa.StructArray.from_arrays(list(fields.values()), fields=list(PIECE))
    ids = b"".join(taken.column("ids").to_pylist())
    sizes = np.diff(lengths[edges])
    return pa.record_batch(
        [
            pa.array(first_id + np.arange(len(sizes))),
            pa.array(sizes.astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(piece_ends[edges].astype(np.int32)), joined),
            binary_array(np.frombuffer(ids, np.uint32), lengths[edges]),
            pa.array((capacity - sizes <= SPARE * capacity) | last),
        ],
        schema=SCHEMA,
    )


def _pieces(part: pa.RecordBatch, ids: np.ndarray, bounds: np.ndarray, capacity: int) -> pa.RecordBatch:
    """One item per document, or several for one longer than a sequence:
    full pieces, with the shorter one first."""
    sizes = np.diff(bounds)
    counts = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    head = sizes - (counts - 1) * capacity
    start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
    length = np.where(piece == 0, head[doc], capacity)
    doc_id = part.column("doc_id").cast(pa.int64()).take(pa.array(doc))
    arrays = [doc_id, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(np.zeros_like(start))]
    one_each = pa.array(np.arange(len(doc) + 1, dtype=np.int32))
    return pa.record_batch(
        [
            pa.array(doc),
            pa.array(length.astype(np.int32)),
            pa.ListArray.from_arrays(one_each, pa.StructArray.from_arrays(arrays, fields=list(PIECE))),
            binary_array(ids, np.append(bounds[doc] + start, len(ids))),
            pa.array(np.zeros(len(doc), bool)),
        ],
        schema=SCHEMA,
    )


def _packed(items: Iterator[pa.RecordBatch], capacity: int, level: int, last: bool) -> Iterator[pa.RecordBatch]:
    next_id = (level << 56) + (TaskContext.get().partitionId() << 32)
    held: list[pa.RecordBatch] = []
    tokens = 0

    def flush() -> pa.RecordBatch:
        table = pa.Table.from_batches(held, SCHEMA).combine_chunks()
        return _merged(table.to_batches()[0], capacity, next_id, last)

    for batch in items:
        if batch.num_rows:
            held.append(batch)
            tokens += pc.sum(batch.column("length")).as_py()
        if tokens >= CHUNK_TOKENS:
            out = flush()
            next_id += out.num_rows
            held, tokens = [], 0
            yield out
    if held:
        yield flush()


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold all documents.

    ``docs`` needs doc_id and text; other columns are ignored. A document is
    its token ids and an end id; a null or empty text is the end id alone.
    Repeated rows are packed as often as they occur, and null doc_ids are
    kept. Returns sequence_id, length, pieces (doc_id, piece, start in the
    document, length, offset in the sequence) and ids (little-endian 32-bit).
    An empty table gives no sequence.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(tokenizer_bytes(tokenizer))

    @frees_memory
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = (_pieces(part, ids, bounds, capacity) for part, ids, bounds in encoded(batches, model.value, memory=REMEMBERED, limit=ENCODED_AT_ONCE))
        return _packed(items, capacity, 0, False)

    packed = stored(docs.select("doc_id", "text").mapInArrow(first, SPARK_SCHEMA), "packed", "final")
    done, waiting = [packed.filter("final")], packed.filter("not final")
    left, level = waiting.count(), 1
    while left:
        tasks = -(-left // BINS_PER_TASK)

        @frees_memory
        def again(batches: Iterator[pa.RecordBatch], level: int = level, last: bool = tasks == 1) -> Iterator[pa.RecordBatch]:
            return _packed((b.cast(SCHEMA) for b in batches), capacity, level, last)

        # Dealt by hash, every task gets the same mix of sizes.
        dealt = waiting.select(*SCHEMA.names).repartition(tasks, F.xxhash64("sequence_id"))
        packed = stored(dealt.mapInArrow(again, SPARK_SCHEMA), "packed", "final")
        done.append(packed.filter("final"))
        waiting, before = packed.filter("not final"), left
        left, level = waiting.count(), level + 1
        if left > 0.9 * before:  # what is left no longer combines
            done.append(waiting)
            break
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("final")


def placements(sequences: DataFrame) -> DataFrame:
    """One row per piece of a document: where it lies, and a checksum of its
    ids as the sequence holds them."""
    piece = F.col("p")
    rows = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p"))
    held = F.expr("substring(ids, cast(p.offset * 4 + 1 as int), cast(p.length * 4 as int))")
    return rows.select(
        piece["doc_id"].alias("doc_id"),
        piece["piece"].alias("piece"),
        piece["start"].alias("start"),
        piece["length"].alias("length"),
        F.crc32(held).alias("ids_crc32"),
        "sequence_id",
        piece["offset"].alias("offset"),
    )
