"""License notices against regular expressions and plain word counting."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm.licenses import NAMED, Automaton, find_licenses, places_of
from strata.llm.license_templates import TEMPLATES

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, places string, score string"


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lowered)


def as_expression(markup: str) -> re.Pattern[str]:
    """The template as a regular expression over words that each end in a space."""
    out = ""
    for piece in re.split("(<<[^>]*>>)", markup):
        if piece == "<<optional>>":
            out += "(?:"
        elif piece == "<<end>>":
            out += ")?"
        elif piece.startswith("<<"):
            out += "(?:[^ ]+ ){0,%s}" % piece[6:-2]
        else:
            out += "".join(f"{w} " for w in words_of(piece))
    return re.compile(f"(?<![^ ]){out}")


@pytest.mark.parametrize("markup", ["a b", "a <<optional>>b <<end>>c", "a <<any 2>>b a", "a a<<optional>> b <<optional>>a <<end>>c<<end>> a", "a b<<any 3>><<optional>> a<<end>> c"])
def test_automaton_equals_regular_expression(markup):
    draw, automaton, pattern = random.Random(5), Automaton(markup), as_expression(markup)
    hits = 0
    for _ in range(3000):
        words = draw.choices("abc", k=draw.randrange(1, 12))
        text = "".join(f"{w} " for w in words)
        starts = places_of(automaton.opening, f" {text}".encode())
        accepted = bool(starts) and automaton.progress([w.encode() for w in words], starts) == 1
        assert accepted == bool(pattern.search(text)), (markup, text)
        hits += accepted
    assert hits > 50


def test_templates_need_mandatory_opening():
    for markup in ("<<optional>>a <<end>>b", "<<any 3>> b", "", "a <<optional>>b"):
        with pytest.raises(ValueError):
            Automaton(markup)


def test_every_template_accepts_its_own_wording():
    for label, markup in TEMPLATES:
        automaton = Automaton(markup)
        full = re.sub("<<any [0-9]+>>", " someone ", markup)
        for text in (re.sub("<<[^>]*>>", " ", full), re.sub("<<optional>>.*?<<end>>", " ", full)):
            words = [w.encode() for w in words_of(f"before {text} after")]
            joined = b" " + b" ".join(words) + b" "
            assert automaton.progress(words, places_of(automaton.opening, joined)) == 1, (label, text)
            # A mandatory word that differs is no match.
            words[-2] = b"different"
            assert automaton.progress(words, places_of(automaton.opening, b" " + b" ".join(words) + b" ") or [0]) < 1


def test_notices_in_documents(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    texts = [
        None,
        "",
        " ... ",
        "Released under the MIT license.",
        "the mit license, MIT-LICENSE; mit licenses",
        f"{gpl}\n\nLICENSED under the Apache License, Version 2.0.",
        "Licensed under the Apache License, version 1.1.",
        "apache éclair license İ mit license",
        "mit license " * 30_000,
        "released under " * 30_000 + "the mit license",
        gpl,
        gpl,
    ]
    rows = [(i if i < 11 else 10, t, "own", "own") for i, t in enumerate(texts)] + [(None, gpl, "own", "own")]
    found = find_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = gpl if row["doc_id"] is None else texts[row["doc_id"]]
        words = words_of(text)
        assert row["n_words"] == len(words)
        expected = []
        for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")):
            run = phrase.split()
            expected += [(label, i) for i in range(len(words)) if words[i : i + len(run)] == run]
        assert sorted((p["label"], p["word"]) for p in row["places"]) == sorted(expected)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[3]["licenses"] == ["mit"] and by_id[3]["score"] == 1
    assert by_id[4]["licenses"] == [] and by_id[4]["score"] == NAMED
    assert by_id[5]["licenses"] == ["apache-2.0", "gpl-3.0"]
    assert by_id[6]["licenses"] == [] and NAMED <= by_id[6]["score"] < 1
    assert by_id[9]["licenses"] == ["mit"]
    assert by_id[0]["score"] == by_id[1]["score"] == by_id[2]["score"] == 0
    assert by_id[None]["licenses"] == by_id[10]["licenses"] == ["gpl-3.0"]
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
