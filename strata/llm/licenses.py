"""License notices in documents, by templates with optional and replaceable regions.

A template is the wording of a license with markup: words between
``<<optional>>`` and ``<<end>>`` may be missing, and ``<<any N>>`` stands for
up to N words of any kind, such as names and years. Each template is compiled
into an automaton over words, which accepts a text that holds all mandatory
words in their order with nothing else between them. All states an automaton
is in are the bits of one integer, so a word is one step for all of them. It
only runs where its first words stand, so most of the corpus is passed over by
a plain search.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import plain_words, slices
from strata.llm.license_templates import PHRASES, TEMPLATES
from strata.session import ship_package

#: Words by which a place where a template may begin is found.
OPENING_WORDS = 4
#: Score of a text that names a license without the wording of any template.
NAMED = 0.5

SCHEMA = "doc_id long, n_words long, places array<struct<label:string,word:long>>, licenses array<string>, score double"


class Automaton:
    """State i means that the text so far matches the template's first i
    words, free words counted with their places."""

    def __init__(self, markup: str):
        self.literal: dict[bytes, int] = defaultdict(int)
        self.free, state = 0, 0
        #: Mandatory words that lie before each state.
        self.mandatory = [0]
        opening: list[bytes] | None = []
        skips, open_regions = defaultdict(set), []
        for piece in re.split(r"(<<[^>]*>>)", markup):
            if not piece.startswith("<<"):
                for word in plain_words(piece.encode()):
                    self.literal[word] |= 1 << state
                    if opening is not None:
                        opening.append(word)
                    self.mandatory.append(self.mandatory[-1] + (not open_regions))
                    state += 1
                continue
            if opening:
                self.opening, opening = opening[:OPENING_WORDS], None
            elif opening is not None:
                raise ValueError("a template must open with mandatory wording")
            if piece == "<<optional>>":
                open_regions.append(state)
            elif piece == "<<end>>":
                skips[open_regions.pop()].add(state)
            else:
                most = int(re.fullmatch(r"<<any (\d+)>>", piece)[1])
                self.free |= ((1 << most) - 1) << state
                for i in range(state, state + most):
                    skips[i].add(state + most)
                self.mandatory += [self.mandatory[-1]] * most
                state += most
        if opening:
            self.opening = opening[:OPENING_WORDS]
        if open_regions or not self.mandatory[-1]:
            raise ValueError("a template needs mandatory words and an end to each optional region")
        self.last = state
        #: States reached from a state without reading a word.
        self.reach: dict[int, int] = {}
        for i in sorted(skips, reverse=True):
            self.reach[i] = 0
            for end in skips[i]:
                self.reach[i] |= 1 << end | self.reach.get(end, 0)
        self.skipping = sum(1 << i for i in self.reach)

    def _closed(self, states: int) -> int:
        left = states & self.skipping
        while left:
            low = left & -left
            states |= self.reach[low.bit_length() - 1]
            left ^= low
        return states

    def progress(self, words: list[bytes], starts: list[int]) -> float:
        """The largest share of the mandatory words that is matched from any
        of the starting places; 1 means that the template is accepted."""
        furthest, states, at = 1, 0, 0
        for k, start in enumerate(starts):
            at, until = max(at, start), starts[k + 1] if k + 1 < len(starts) else len(words)
            states = self._closed(states | 1)
            while states and at < until:
                states = self._closed((states & (self.literal.get(words[at], 0) | self.free)) << 1)
                furthest |= states
                at += 1
            if furthest >> self.last:
                return 1.0
        return self.mandatory[furthest.bit_length() - 1] / self.mandatory[-1]


def places_of(run: list[bytes], text: bytes) -> list[int]:
    """Where the words of ``run`` stand in ``text``, counted in words. The
    text has single spaces between its words and one at either end."""
    needle = b" " + b" ".join(run) + b" "
    found, word, before, at = [], 0, 0, text.find(needle)
    while at >= 0:
        word += text.count(b" ", before, at)
        found.append(word)
        before, at = at, text.find(needle, at + 1)
    return found


class Notice(NamedTuple):
    n_words: int
    places: list[tuple[str, int]]
    licenses: list[str]
    score: float


def read_notice(text: bytes, phrases: dict[str, str], automata: list[tuple[str, Automaton]]) -> Notice:
    """Everything one text says about its license."""
    words = plain_words(text)
    joined = b" " + b" ".join(words) + b" "
    places = [(label, at) for phrase, label in phrases.items() for at in places_of(phrase.encode().split(), joined)]
    score = NAMED if places else 0.0
    licenses = set()
    for label, automaton in automata:
        starts = places_of(automaton.opening, joined)
        if starts:
            share = automaton.progress(words, starts)
            score = max(score, share)
            if share == 1:
                licenses.add(label)
    return Notice(len(words), places, sorted(licenses), score)


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License names and notices of every document.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs
    of letters, digits and characters beyond ASCII, A-Z in lower case. Returns
    doc_id, n_words, places (label and word number of every phrase found),
    licenses (labels of the templates accepted) and score: 1 if a template is
    accepted, else the largest share of one that is matched, and at least
    ``NAMED`` if there is any place. Null and empty texts have no word, no
    place and score 0. Repeated rows and rows with a null doc_id are judged
    each on its own; an empty table gives no row.
    """
    ship_package(docs.sparkSession)
    automata: list[tuple[str, Automaton]] = [(label, Automaton(markup)) for label, markup in templates]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
        for part in slices(batches):
            notices = [read_notice(text or b"", phrases, automata) for text in part.column("text").cast(pa.binary()).to_pylist()]
            n_words, places, licenses, scores = zip(*notices)
            places = [[{"label": label, "word": word} for label, word in found] for found in places]
            columns = [pa.array(n_words, pa.int64()), pa.array(places, place), pa.array(licenses, pa.list_(pa.string())), pa.array(scores)]
            yield pa.record_batch([part.column("doc_id"), *columns], names=["doc_id", "n_words", "places", "licenses", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(found, SCHEMA)
