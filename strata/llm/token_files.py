"""Token files: the ids of a corpus in document order, grammar-compressed.

A file set is a Parquet table of blocks. A block holds the ids of a run of
documents as Re-Pair leaves them: frequent pairs of neighbouring symbols
are replaced by new symbols, round after round. With the sequence it stores
the rules, each rule's expansion length, and where each document starts, so
any document can be decoded without expanding the rest of its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import frees_memory
from strata.llm.storage import tokenizer_bytes
from strata.llm.tokens import END_ID, binary_array, encoded
from strata.session import ship_package

BLOCK_IDS = 2_000_000
ROUNDS = 8
#: A pair is worth a rule from this many places in a block on.
FREQUENT = 24
#: Slots that pairs are counted in: few enough to stay in a core's cache.
TABLE_BITS = 17
#: Bytes of text that a task encodes at once.
ENCODED_AT_ONCE = 4_000_000

BLOCK = (
    "part int, part_start long, n_ids long, doc_ids array<long>, starts binary,"
    " first_rule long, rules binary, lengths binary, symbols binary"
)
BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("part_start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.binary()),
        ("first_rule", pa.int64()),
        ("rules", pa.binary()),
        ("lengths", pa.binary()),
        ("symbols", pa.binary()),
    ]
)


def compress(ids: np.ndarray, rounds: int = ROUNDS, frequent: int = FREQUENT) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, rules (a pair each) and the number of the first rule.

    Each round counts pairs in a hash table that keeps one pair per slot, and
    replaces all frequent ones from left to right. A document's end id never
    opens a pair, so every document starts at a symbol.
    """
    symbols = ids.astype(np.uint32)
    first_rule = next_rule = int(ids.max()) + 1 if len(ids) else 0
    rules = [np.empty((0, 2), np.uint32)]
    for number in range(rounds):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        slots = (pairs * np.uint64(0x9E3779B97F4A7C15 + 2 * number) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        owner = np.zeros(1 << TABLE_BITS, np.uint64)
        owner[slots] = pairs
        hits = (owner[slots] == pairs) & (symbols[:-1] != END_ID)
        counts = np.bincount(slots[hits], minlength=1 << TABLE_BITS)
        chosen = np.flatnonzero(counts >= frequent)
        if not len(chosen):
            break
        rule = np.zeros(1 << TABLE_BITS, np.uint32)
        rule[chosen] = np.arange(next_rule, next_rule + len(chosen))
        at = np.flatnonzero(hits & (rule[slots] > 0))
        # Of overlapping places, every second is replaced.
        opens = np.concatenate([[True], np.diff(at) > 1])
        run = np.maximum.accumulate(np.where(opens, at, 0))
        at = at[(at - run) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = rule[slots[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack([owner[chosen] >> np.uint64(32), owner[chosen] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        next_rule += len(chosen)
    return symbols, np.concatenate(rules), first_rule


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Ids that each rule stands for; a rule only uses earlier ones."""
    lengths = np.ones(len(rules), np.int64)
    known = 0
    while known < len(rules):
        inner = rules.astype(np.int64) - first_rule
        ready = known + np.argmax(np.append((inner[known:] >= known).any(axis=1), True))
        parts = inner[known:ready]
        lengths[known:ready] = np.where(parts < 0, 1, lengths[np.maximum(parts, 0)]).sum(axis=1)
        known = ready
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(rules) and (nested := symbols >= first_rule).any():
        ends = np.cumsum(nested + 1)
        out = np.repeat(symbols, nested + 1)
        pair = rules[symbols[nested] - first_rule]
        out[ends[nested] - 2], out[ends[nested] - 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def document_ids(block: dict, number: int) -> np.ndarray:
    """Ids of one document of a block, expanding only the symbols it needs."""
    symbols = np.frombuffer(block["symbols"], np.uint32)
    rules = np.frombuffer(block["rules"], np.uint32).reshape(-1, 2)
    lengths = np.frombuffer(block["lengths"], np.int64)
    starts = np.frombuffer(block["starts"], np.int64)
    first = block["first_rule"]
    ruled = symbols >= first
    sizes = np.ones(len(symbols), np.int64)
    sizes[ruled] = lengths[symbols[ruled] - first]
    a, b = np.searchsorted(np.cumsum(sizes) - sizes, starts[number : number + 2])
    return expand(symbols[a:b], rules, first)


def blocks(batches: Iterator[pa.RecordBatch], model: str, part: int) -> Iterator[pa.RecordBatch]:
    """The blocks of one written part, as rows of BLOCK."""
    done = 0
    held: list[tuple[list, np.ndarray, np.ndarray]] = []
    size = 0

    def flush() -> pa.RecordBatch:
        ids = np.concatenate([x[1] for x in held])
        sizes = np.concatenate([np.diff(x[2]) for x in held])
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        symbols, rules, first = compress(ids)
        lengths = expansion_lengths(rules, first)
        doc_ids = [i for x in held for i in x[0]]
        row = [part, done, len(ids), doc_ids, starts.tobytes(), first, rules.tobytes(), lengths.tobytes(), symbols.tobytes()]
        return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, BLOCK_SCHEMA)], schema=BLOCK_SCHEMA)

    for batch, ids, bounds in encoded(batches, model, limit=ENCODED_AT_ONCE):
        # A column would keep the whole batch, texts included, in memory.
        held.append((batch.column("doc_id").to_pylist(), ids, bounds))
        size += len(ids)
        if size >= BLOCK_IDS:
            yield flush()
            done, held, size = done + size, [], 0
    if held:
        yield flush()


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of all documents to ``path`` in ascending doc_id order.

    ``docs`` needs doc_id and text; other columns are ignored. Each text is
    followed by an end id; a null text is the end id alone. Null doc_ids come
    first, and rows with equal doc_ids are ordered by text.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_bytes(tokenizer))

    @frees_memory
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from blocks(batches, model.value, TaskContext.get().partitionId())

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").orderBy("doc_id", "text").mapInArrow(written, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of every
    document in the files; ids are little-endian 32-bit."""
    ship_package(spark)
    blocks = spark.read.schema(BLOCK).parquet(path)
    # One row of two numbers per written part: small enough for one window
    # and to send to all tasks, so that decoded ids stay where they are.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("before"))

    @frees_memory
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {c: batch.column(c)[i] for c in batch.schema.names}
                raw = {c: np.frombuffer(block[c].as_buffer(), kind) for c, kind in (("symbols", np.uint32), ("rules", np.uint32), ("starts", np.int64))}
                ids = expand(raw["symbols"], raw["rules"].reshape(-1, 2), block["first_rule"].as_py())
                starts = raw["starts"]
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(starts) - 1, block["part"].as_py(), np.int32)),
                        block["doc_ids"].values,
                        pa.array(starts[:-1] + block["part_start"].as_py()),
                        binary_array(ids, starts),
                    ],
                    names=["part", "doc_id", "start", "ids"],
                )

    decoded = blocks.drop("n_ids", "lengths").mapInArrow(documents, "part int, doc_id long, start long, ids binary")
    return decoded.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
