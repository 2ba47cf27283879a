"""The text operators on small invented rows, odd ones included, against
brute force, exact round trips or held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import fingerprints, language, line_dedup, mixing, near_dup, packing, quality_model, quality_rules, token_files, toxicity
from strata.llm.near_dup import UPPER

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, size string, score string"
PASSAGE = " ".join(f"shared{i}" for i in range(60))
ODD = [None, "", " \t\n ", "one", "<|endoftext|>", "a  b\n\n c \n", "été \U0001f600 中文", "x" * 5000, "la " * 4000]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented prose with copies, near copies, one passage in many texts,
    and odd texts."""
    draw = random.Random(3)
    vocabulary = ["the", "of", "and", *("".join(draw.choices("abcdefgh", k=6)) for _ in range(400))]
    out: list[str | None] = list(ODD)
    for i in range(60):
        words = draw.choices(vocabulary, k=draw.randrange(12, 300))
        out.append(" ".join(words))
        if i % 6 == 0:
            out += [" ".join(words), " ".join([*words[:-1], "changed"])]
        if i % 7 == 0:
            out.append(f"{' '.join(words[:9])}\n{PASSAGE}\n{i}")
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Clashing column names, a null id and null attributes included."""
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 4}" if i % 4 else None, 0, "own", "own", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def with_null_id(spark, docs):
    return docs.unionByName(spark.createDataFrame([(None, "no id here", None, None, 0, "", "", "")], SCHEMA))


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}


def test_packed_sequences_hold_every_token_once(docs, ids):
    sequences = packing.pack_documents(docs, capacity=512)
    pieces = packing.placements(sequences).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, own in pieces.groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids[doc_id])
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[doc_id][p.start : p.start + p.length].tobytes())
    assert set(pieces.doc_id) == set(ids)
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum()[:-1]] and held.length.sum() <= 512
    assert pieces.sequence_id.nunique() <= 1.1 * sum(map(len, ids.values())) / 512 + 1


def test_token_files_round_trip(spark, docs, ids, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path)
    rows = token_files.read_token_files(spark, path).toPandas().sort_values("start")
    assert rows.doc_id.tolist() == sorted(ids)
    assert all(bytes(r.ids) == ids[r.doc_id].tobytes() for r in rows.itertuples())
    assert rows.start.tolist() == [0, *np.cumsum([len(ids[i]) for i in sorted(ids)])[:-1]]
    block = spark.read.parquet(path).first().asDict()
    assert all((token_files.document_ids(block, k) == ids[i]).all() for k, i in enumerate(block["doc_ids"]))


def test_grammar_compression_round_trip():
    draw = np.random.default_rng(1)
    for values in (np.zeros(0), np.zeros(9), np.ones(100), draw.integers(0, 5, 5000), np.tile(draw.integers(1, 99, 50), 80)):
        symbols, rules, first = token_files.compress(values.astype(np.uint32))
        assert (token_files.expand(symbols, rules, first) == values).all()
        sizes = token_files.expansion_lengths(rules, first)
        assert sizes.tolist() == [len(token_files.expand(np.array([first + k], np.uint32), rules, first)) for k in range(len(rules))]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, texts, size):
    sets = {}
    for i, t in texts.items():
        words = [w for w in (t or "").translate(UPPER).replace("\n", " ").replace("\t", " ").split(" ") if w]
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    rows = near_dup.near_duplicates(docs, size).toPandas().set_index("doc_id")
    assert rows.component_id.to_dict() == root and rows.n_shingles.to_dict() == {i: len(s) for i, s in sets.items()}
    assert (rows.kept == (rows.index == rows.component_id)).all()


def test_copies_linked_only_by_their_original_form_one_group(spark):
    """Invented copies of one text, each with three words of its own: like the
    original by 0.8 or more, but mostly not like each other."""
    draw = random.Random(11)
    original = [f"w{i}" for i in range(200)]
    copies = [original]
    for i in range(1000):
        words = list(original)
        for at in draw.sample(range(5, 195), 3):
            words[at] = f"own{i}x{at}"
        copies.append(words)
    rows = [((i * 7919 + 500) % 1001, " ".join(words)) for i, words in enumerate(copies)]
    found = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.component_id for r in found.collect()} == {0}


def test_every_pair_of_a_crowded_key_is_settled(spark, monkeypatch):
    """Invented texts that share a long passage, some of them in like pairs."""
    monkeypatch.setattr(near_dup, "CROWD", 20)
    passage, rows = [f"p{i}" for i in range(150)], []
    for i in range(150):
        words = [*passage, *(f"own{i}x{k}" for k in range(60))]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:-9], *(f"end{i}x{k}" for k in range(9))]))]
    found = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(300)}


def test_later_copies_of_a_passage_go(docs, texts):
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    holders = [i for i, r in rows.items() if PASSAGE in (r.text or "")]
    assert holders == [min(i for i, t in texts.items() if t and PASSAGE in t)]
    assert all(rows[i].text == texts[i] and not rows[i].removed_lines for i in range(len(ODD)))
    left = {line.strip() for r in rows.values() for line in (r.text or "").split("\n")}
    assert all(line.strip() in left for t in texts.values() for line in (t or "").split("\n"))


def test_mix_meets_targets(docs):
    rows = mixing.allocate(docs).toPandas()
    assert (rows.taken <= 2 * rows["size"]).all() and len(rows) == docs.count()
    sources = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sources.taken - sources.target) <= 1).all() and (sources.target <= 2 * sources["size"] + 1e-6).all()
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum())
    # The mix holds whole documents, so a source may miss its target by half of one.
    mixed = mixing.mix(docs).withColumn("words", F.regexp_count("text", F.lit(mixing.WORD))).toPandas()
    texts = set(docs.toPandas().itertuples(index=False, name=None))
    assert set(mixed.drop(columns="words").itertuples(index=False, name=None)) <= texts
    words, largest = mixed.groupby("source", dropna=False).words.sum(), rows.groupby("source", dropna=False)["size"].max()
    assert (abs(words - sources.taken) <= largest / 2 + 1).all()


def test_fingerprints_stand_an_edit(docs, texts):
    rows = fingerprints.edit_resistance(docs).toPandas().set_index("doc_id")
    assert sorted(rows.index) == sorted(texts) and rows.n_chars.to_dict() == {i: len(t or "") for i, t in texts.items()}
    long = rows[rows.n_chars > 400].drop(index=[i for i in range(len(ODD))], errors="ignore")
    assert long.near_edited.median() > 0.35 > long.near_next.median()
    same = {}
    for i, t in texts.items():
        assert same.setdefault(t or "", rows.fingerprint[i]) == rows.fingerprint[i]


def test_text_statistics_equal_brute_force(docs, texts):
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        windows: dict[tuple, list[int]] = {}
        for k in range(len(words) - 4):
            windows.setdefault(tuple(words[k : k + 5]), []).append(k)
        repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t")]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_rules_keep_ordinary_text_only(spark):
    draw = random.Random(5)
    prose = [(i, " ".join("".join(draw.choices("abcdefg", k=draw.randrange(2, 9))) for _ in range(draw.randrange(60, 300)))) for i in range(200)]
    junk = [(1000 + i, " ".join(f"{w}### | $$$" for w in prose[i][1].split())) for i in range(10)]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in prose + junk], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judge(rows).filter("kept").collect()}
    assert kept >= {i for i, _ in prose} and not kept & {i for i, _ in junk}


def test_small_sources_are_held_against_their_language(spark):
    """Invented prose of one large source; few texts, junk too, of others."""
    draw = random.Random(6)
    prose = [" ".join("".join(draw.choices("abcdefg", k=draw.randrange(2, 9))) for _ in range(draw.randrange(60, 300))) for _ in range(450)]
    rows = [(i, t, "en", "large") for i, t in enumerate(prose[:440])]
    for i, (lang, source) in enumerate([("en", "tiny"), ("en", None), (None, "large")]):
        rows += [(1000 + i, prose[440 + i], lang, source), (2000 + i, " ".join(f"{w}### | $$$" for w in prose[445 + i].split()), lang, source)]
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).filter("kept").collect()}
    assert kept == {*range(440), 1000, 1001, 1002}


def test_models_on_held_out_documents(spark):
    """Invented languages and insults."""
    draw = random.Random(7)
    letters, rows = {"aa": "abcde", "bb": "efghi"}, []
    for i in range(600):
        lang = draw.choice(list(letters))
        words = ["".join(draw.choices(letters[lang], k=5)) for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            words[3:3] = ["zounds", "varlet"]
        poor = i % 7 == 0
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if poor else " ".join(words), lang, int(toxic), int(not poor)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    learn, held = F.col("doc_id") % 3 != 1, lambda df: df.filter("doc_id % 3 = 1").toPandas()
    scored = held(toxicity.score(table, toxicity.fit(table, table, learn)))
    assert ((scored.toxicity >= 0.7) == (scored.toxic == 1)).mean() > 0.97
    named = held(language.identify(table, language.fit(table, learn)))
    assert (named.lang == named.lang_pred).mean() > 0.97
    ratings = table.select("doc_id", F.col("quality").alias("grade"))
    rated = held(quality_model.rate(table, quality_model.fit(table, ratings, learn)))
    assert ((rated.tail_probability >= 0.5) == (rated.quality == 1)).mean() > 0.97


def test_odd_rows_and_empty_tables(spark, docs, with_null_id):
    labels = spark.createDataFrame([(12, 1), (13, 0), (None, 1), (14, None)], "doc_id long, toxic int")
    ratings = labels.select("doc_id", F.col("toxic").alias("grade"))
    everything = F.lit(True)
    for table in (with_null_id, docs.limit(0)):
        n = table.count()
        assert toxicity.score(table, toxicity.fit(table, labels, everything)).count() == n
        assert language.identify(table, language.fit(table, everything)).count() == n
        assert quality_model.rate(table, quality_model.fit(table, ratings, everything)).count() == n
        assert quality_rules.judge(table).count() == n
        assert near_dup.near_duplicates(table).count() == n
        assert line_dedup.remove_repeated_lines(table).count() == n
        assert mixing.allocate(table).count() == n
        assert fingerprints.edit_resistance(table).count() == n
        assert packing.placements(packing.pack_documents(table)).select("doc_id").distinct().count() == n
