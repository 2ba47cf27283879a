"""Reject documents whose text statistics are outliers of their kind.

Each document has a few statistics: length, word length, symbols, repeated
lines and repeated words. Per language and source, the minimum covariance
determinant estimate finds the centre and spread of the tightest three
quarters of documents, so that junk does not hide itself; a document far
from it by Mahalanobis distance is rejected. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
WINDOW = 5
#: Groups with fewer documents are held against their language or all.
GROUP_ROWS = 400
#: Share of each group that the estimate rests on.
CORE = 0.75
STEPS = 4
#: Squared distance at which one in a million normal documents is rejected
#: (chi-square, five degrees), and the median of that distribution.
CUTOFF, MEDIAN = 35.9, 4.351
#: Smallest spread that counts for each statistic; most documents have no
#: symbol and no repeated line at all.
FLOORS = {"length": 0.3, "word_length": 0.5, "symbols": 0.08, "lines": 0.08, "repeats": 0.08}


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every text (null: no words).

    n_words; word_chars, code points in words; n_symbols, of #*$%&|<>;
    n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in five-word windows that occur twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    rows = docs.select("doc_id", "lang", "source", text.alias("text"), trimmed.alias("trimmed"))
    rows = rows.withColumn("words", F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", SPACE)))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    rows = rows.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("h"),
    )

    def window(first, at):
        return F.xxhash64(first, *(F.get("h", at + k) for k in range(1, WINDOW)))

    starts = F.slice("h", 1, F.greatest(F.size("h") - (WINDOW - 1), F.lit(0)))
    rows = rows.withColumn("windows", F.transform(starts, window))
    # Only texts with a repeated window sort their windows to find them.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda value, at: F.struct(value.alias("w"), at.alias("at")))
    rows = rows.withColumn("ordered", F.when(repeats, F.sort_array(placed)))

    def repeated(item, k):
        near = (F.get("ordered", k - 1)["w"], F.get("ordered", k + 1)["w"])
        return F.coalesce(item["w"] == near[0], F.lit(False)) | F.coalesce(item["w"] == near[1], F.lit(False))

    rows = rows.withColumn("again", F.sort_array(F.transform(F.filter("ordered", repeated), lambda item: item["at"])))
    covered = F.transform("again", lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("again", k + 1) - at, F.lit(WINDOW))))
    words = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.select(
        "doc_id",
        "lang",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(words, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _vector() -> dict[str, Column]:
    """Statistics on scales where ordinary documents are near normal."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "length": F.log1p("n_words"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _estimate(rows: DataFrame) -> DataFrame:
    """Centre and lower Cholesky factor of the covariance, per cell."""
    names = list(FLOORS)
    sums = [F.avg(a).alias(f"m_{a}") for a in names]
    sums += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]]
    model = rows.groupBy("cell").agg(*sums)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{a}_{b}")
            for c in names[:j]:
                rest = rest - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            floor = FLOORS[a] ** 2
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + floor) if i == j else rest / F.col(f"l_{b}_{b}")
            model = model.withColumn(f"l_{a}_{b}", value)
    return stored(model.select("cell", *(f"m_{a}" for a in names), *(f"l_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1])), "centres")


def _distances(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row to its cell's centre."""
    names = list(FLOORS)
    # One row per cell is small, while one cell may hold the whole table.
    out = rows.drop("distance").join(F.broadcast(model), "cell")
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"y_{b}")
        out = out.withColumn(f"y_{a}", rest / F.col(f"l_{a}_{a}"))
    return out.select(*rows.drop("distance").columns, sum((F.col(f"y_{a}") ** 2 for a in names[1:]), F.col(f"y_{names[0]}") ** 2).alias("distance"))


def judge(docs: DataFrame) -> DataFrame:
    """Counts of every document with base_failed, distance and kept.

    ``docs`` needs doc_id, text, lang and source. base_failed: under ten
    words, or over a fifth of the words in repeated windows; such documents
    are rejected and don't count for the estimate. The others are judged by
    distance within their language and source; small groups, and rows with a
    null in either, are held against all sound documents of their language, or
    of the whole table where the language is small or null.
    """
    # Stored with a number for each row, since ids may repeat or be null.
    counted = stored(text_statistics(docs).withColumn("row_number", F.monotonically_increasing_id()), "statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    sound = counted.filter("not base_failed")
    sizes = stored(sound.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")), "sizes")
    by_lang = sizes.groupBy("lang").agg(F.sum("n").alias("all_n")).withColumnRenamed("lang", "its_lang")
    pair, lang = F.concat_ws("\x00", F.lit("pair"), "lang", "source"), F.concat_ws("\x00", F.lit("lang"), "lang")
    own = F.when((F.col("n") >= GROUP_ROWS) & F.col("source").isNotNull() & F.col("lang").isNotNull(), pair)
    own = own.when((F.col("all_n") >= GROUP_ROWS) & F.col("lang").isNotNull(), lang).otherwise(F.lit("all"))
    groups = sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("its_lang")))
    groups = stored(groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), own.alias("own"), F.when(F.col("lang").isNotNull(), lang).alias("wider")), "groups")
    # A document is judged in one cell, but counts for the estimate of every
    # wider cell that some small group is judged in.
    cells = groups.withColumn("cell", F.explode(F.array_distinct(F.array("own", "wider", F.lit("all")))))
    cells = cells.join(groups.select(F.col("own").alias("cell")).distinct(), "cell", "left_semi").withColumn("judged", F.col("own") == F.col("cell"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    rows = stored(sound.join(cells, same).select("row_number", "cell", "judged", *(c.alias(n) for n, c in _vector().items())), "vectors")
    # Start from medians: the core is what lies near them on every scale.
    middle = rows.groupBy("cell").agg(*(F.percentile_approx(n, 0.5).alias(f"m_{n}") for n in FLOORS))
    spread = sum(((F.col(n) - F.col(f"m_{n}")) / floor) ** 2 for n, floor in FLOORS.items())
    near = rows.join(F.broadcast(middle), "cell").select(*rows.columns, spread.alias("distance"))
    for _ in range(STEPS):
        limits = near.groupBy("cell").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        core = near.join(F.broadcast(limits), "cell").filter("distance <= limit")
        near = _distances(rows, _estimate(core))
    # The core understates the spread; the median distance shows by how much.
    scale = near.groupBy("cell").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / MEDIAN, F.lit(1.0)).alias("scale"))
    verdicts = near.filter("judged").join(F.broadcast(scale), "cell").select("row_number", (F.col("distance") / F.col("scale")).alias("distance"))
    out = counted.join(verdicts, "row_number", "left").drop("row_number")
    return out.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))
