"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served in
proportion to its weight. A document's virtual finish time is the number of
its source's words up to and including it, divided by the weight; the mix is
all documents in order of finish time until the budget of words is spent. A
source that runs out starts once more, up to the allowed number of passes,
and the others share what it leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
PASSES = 2
#: Documents of one source that a single window sorts, about.
BUCKET_ROWS = 4_000
WORD = r"[^\x20\x09-\x0D]+"


def _queue(docs: DataFrame) -> tuple[DataFrame, int]:
    """Documents with their size, place in the shuffle and bucket of it."""
    place = F.xxhash64(F.lit("mix"), "doc_id")
    queued = docs.withColumns({"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"), "place": place})
    buckets = max(1, docs.count() // BUCKET_ROWS)
    return queued.withColumn("bucket", F.shiftrightunsigned("place", 1) % buckets), buckets


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """Target words per source from (source, source_size). Weights go to the
    sources in code point order, null last, and repeat. All sources are served
    at their weight until the virtual time at which the budget is spent; a
    source stops at ``passes`` times its size. One row per source throughout."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    full = passes * F.col("source_size").cast("double")
    rows = totals.withColumn("weight", weight).withColumn("full_at", full / F.col("weight"))
    by_time = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    all_rows = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spent = F.coalesce(F.sum(full).over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(by_time.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(all_rows)
    rows = rows.withColumn("time", (F.lit(budget) * total - spent) / waiting)
    # The first source that is not yet full when the budget ends sets the time.
    end = F.first(F.when(F.col("time") <= F.col("full_at"), F.col("time")), ignorenulls=True).over(all_rows)
    target = F.least(full, F.col("weight") * F.coalesce(end, F.lit(float("inf"))))
    return rows.select("source", "source_size", "weight", target.alias("target"))


def allocate(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """``docs`` with size, source_size, weight, target, before (words of its
    source ahead of it) and taken (words that the mix takes of it, repeats
    counted). ``docs`` needs doc_id, text and source; a null text has size 0.
    Input columns with these names are replaced; all others are kept, whatever
    they are called."""
    added = ["size", "source_size", "weight", "target", "before", "taken"]
    kept = [c for c in docs.columns if c not in added]
    # Other columns travel in one struct, where no name can clash.
    queued, _ = _queue(docs.select("doc_id", "text", "source", F.struct(*(c for c in kept if c != "text")).alias("row")))
    # Sums per bucket place each bucket in its queue, so that no window ever
    # holds a whole source.
    sums = stored(queued.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "mix-buckets")
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sums.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(ahead), F.lit(0)).alias("bucket_start"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, budget, passes)
    placed = buckets.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
    placed = placed.select(F.col("b.source").alias("of_source"), F.col("b.bucket").alias("of_bucket"), "bucket_start", "source_size", "weight", "target")
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = queued.withColumn("in_bucket", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(placed, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
    rows = rows.withColumn("before", F.col("in_bucket") + F.col("bucket_start"))
    taken = sum((words_in_pass(k) for k in range(1, passes)), words_in_pass(0))
    own = (F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in kept)
    return rows.withColumn("taken", taken).select(*own, *added)


def words_in_pass(number: int | Column) -> Column:
    """Words taken of a document in one pass over its source; the document at
    which the source's target ends is taken in part."""
    left = F.round("target").cast("long") - F.col("source_size") * number - F.col("before")
    return F.least("size", F.greatest(left, F.lit(0)))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """The mixed corpus in order of virtual finish time, with the columns of
    ``docs``. A document comes once for every pass that takes it, and always
    whole: the one at which a source's target ends is taken if at least half
    of it fits."""
    queue = docs.select("doc_id", "text", "source", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    rows = allocate(queue, weights, budget, passes).withColumn("pass", F.explode(F.array(*map(F.lit, range(passes)))))
    # A document without words costs nothing and stays in the first pass.
    fits = (F.col("size") > 0) & (2 * words_in_pass(F.col("pass")) >= F.col("size"))
    rows = rows.filter(fits | ((F.col("size") == 0) & (F.col("pass") == 0)))
    finish = (F.col("source_size") * F.col("pass") + F.col("before") + F.col("size")) / F.col("weight")
    own = (F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)
    return rows.withColumn("finish", finish).orderBy("finish", "doc_id").select(*own)
