"""Vectorized text handling on Arrow batches, shared by the text operators.

Spark hands a task its rows in Arrow batches. These helpers cut a batch
into slices of bounded text size, split texts into words and number the
distinct words, so that per-word work is done once per distinct word and
all else runs in numpy on whole slices.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frees_memory(work: Work) -> Work:
    """``work`` on a task's batches, after which the worker gives free memory
    back to the system. Spark keeps workers for later tasks, and what their
    allocators hold on to would count against the executor all that time."""

    @functools.wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)

    return run


class Words(NamedTuple):
    """Words of a slice: ``vocabulary[codes]`` in text order; text i has the
    codes from ``starts[i]`` to ``starts[i + 1]``."""

    vocabulary: list[str]
    codes: np.ndarray
    starts: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches again, each with about ``limit`` bytes of text or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def split_lists(lists: pa.ListArray, keep_empty: bool = False) -> Words:
    """Number the distinct strings of a list column; null lists are empty."""
    starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
    coded = pc.dictionary_encode(lists.flatten())
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    if not keep_empty and "" in vocabulary:
        full = codes != vocabulary.index("")
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        codes = codes[full]
    return Words(vocabulary, codes, starts)


def words_of(texts: pa.Array) -> Words:
    """Words between ASCII white space; a null text has none."""
    return split_lists(pc.ascii_split_whitespace(texts))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (rows of the first axis) per text."""
    total = np.concatenate([np.zeros_like(values[:1], dtype=np.float64), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_hashes(strings: list[str]) -> np.ndarray:
    """A 64-bit hash of each string, the same on every machine."""
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(s) for s in strings), np.uint64, len(strings))


def ngram_slots(vocabulary: list[str], n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of lower-cased words, each word with a space
    at either end, and the index of the word that each belongs to."""
    letters = np.frombuffer((" " + " ".join(vocabulary) + " ").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    gaps = letters == 32
    owner = np.cumsum(gaps) - 1
    count = len(letters) - n + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = np.ones(count, bool)
    value = np.zeros(count, np.uint64)
    for k in range(n):
        value = value * np.uint64(0x100000001B3) + letters[k : k + count]
        if 0 < k < n - 1:
            inside &= ~gaps[k : k + count]
    slots = (mix(value[inside]) >> np.uint64(64 - bits)).astype(np.int64)
    return slots, owner[:count][inside]


#: Every byte as a word splitter sees it: A-Z in lower case, and a space for
#: ASCII characters that are neither letters nor digits.
PLAIN = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII of a UTF-8 text,
    with A-Z in lower case."""
    return text.translate(PLAIN).split()
