"""Token ids of whole texts, as little-endian 32-bit binary columns.

A byte-level BPE never merges across the gap between a word and the space
after it, so a text's ids are the ids of its space-led pieces in order.
Each Python worker keeps the ids of pieces it has met; the tokenizer only
sees new ones. Texts with a piece that ends in white space (runs of
spaces, tabs, line ends before a space) go to the tokenizer whole, since
such runs are split by their neighbours.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.batches import SLICE_BYTES, slices, split_lists

END_ID = 0
#: Bytes that a worker remembers in pieces before it starts afresh. Half of a
#: task's new pieces come again in the next one.
MEMORY = 240_000_000
#: Bytes that a piece takes besides its letters and ids.
PIECE_BYTES = 160
#: Pieces that are encoded as one text.
JOINT = 2_000
#: The letter that stands for a space in byte-level vocabularies.
SPACE_LETTER = "\u0120"

_encoders: dict[tuple[int, int], "Encoder"] = {}


def encoder(model: str, memory: int = MEMORY) -> "Encoder":
    """The worker's encoder for a tokenizer's JSON text."""
    key = hash(model), memory
    if key not in _encoders:
        _encoders[key] = Encoder(model, memory)
    return _encoders[key]


class Encoder:
    def __init__(self, model: str, memory: int = MEMORY):
        self.memory = memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        #: Whether a token starts with a space.
        self.opens = np.zeros(max(names.values()) + 1, bool)
        self.opens[[i for name, i in names.items() if name[0] == SPACE_LETTER]] = True
        self._forget()

    def _forget(self) -> None:
        self.slot: dict[str, int] = {}
        #: Slots of pieces that end in white space.
        self.loose: set[int] = set()
        self.ids = np.empty(1 << 20, np.uint32)
        self.used = 0
        self.letters = 0
        #: The ids of slot i are ids[begins[i]:begins[i + 1]].
        self.begins = np.zeros(1 << 18, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _remember(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        first, last = len(self.slot), len(self.slot) + len(pieces)
        while last >= len(self.begins):
            self.begins = np.concatenate([self.begins, np.empty_like(self.begins)])
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.begins[first + 1 : last + 1] = self.used + np.cumsum(sizes)
        self.used += len(ids)
        self.letters += sum(map(len, pieces))
        self.slot.update(zip(pieces, range(first, last)))

    def _slots(self, pieces: list[str]) -> np.ndarray:
        known = self.slot
        joint, single = [], []
        for p in dict.fromkeys(pieces):
            if p not in known:
                (joint if p[:1] == " " and not p[-1].isspace() else single).append(p)
        if joint:
            # Encoded as a few long texts: only a piece's first token starts
            # with a space, so these tokens part the pieces again.
            ids = np.concatenate(self._encode(["".join(joint[i : i + JOINT]) for i in range(0, len(joint), JOINT)]))
            self._remember(joint, ids, np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids))))
        if single:
            self.loose.update(len(known) + i for i, p in enumerate(single) if p[-1:].isspace())
            found = self._encode(single)
            self._remember(single, np.concatenate(found), np.array([len(ids) for ids in found]))
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start; every
        text ends with END_ID, and a null text counts as empty."""
        if len(self.slot) * PIECE_BYTES + self.letters + 4 * self.used > self.memory:
            self._forget()
        texts = pc.fill_null(texts, "")
        pieces = split_lists(pc.split_pattern(texts, " "), keep_empty=True)
        vocabulary, codes, starts = pieces
        firsts, lasts = starts[:-1], starts[1:] - 1
        slots = self._slots([" " + p for p in vocabulary])[codes]
        slots[firsts] = self._slots([vocabulary[c] for c in codes[firsts].tolist()])
        whole = np.zeros(len(texts), bool)
        if self.loose:
            at = np.isin(slots, np.fromiter(self.loose, np.int64))
            at[lasts] = False
            whole = np.diff(np.concatenate([[0], np.cumsum(at)])[starts]) > 0
        sizes = self.begins[slots + 1] - self.begins[slots]
        ends = np.cumsum(sizes)
        flat = self.ids[np.repeat(self.begins[slots] - ends + sizes, sizes) + np.arange(ends[-1])]
        per_text = np.diff(np.concatenate([[0], ends])[starts])
        # A text encoded whole replaces what its pieces gave.
        extra = {i: self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids for i in np.flatnonzero(whole).tolist()}
        places = np.cumsum(per_text)
        out = np.insert(flat, places, END_ID)
        bounds = np.concatenate([[0], places + np.arange(1, len(places) + 1)])
        if extra:
            parts = [np.array([*extra[i], END_ID], np.uint32) if i in extra else out[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
            out, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return out, bounds


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values from runs of an integer array, without copying rows."""
    if len(bounds) == 1:
        return pa.array([], pa.binary())
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * data.itemsize).astype(np.int32)), pa.py_buffer(data)]
    )


def encoded(
    batches: Iterator[pa.RecordBatch], model: str, text: str = "text", memory: int = MEMORY, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each slice of the batches, of about ``limit`` bytes, with its ids and
    their bounds."""
    worker = encoder(model, memory)
    for part in slices(batches, text, limit):
        yield part, *worker.encode(part.column(text))
