"""Mixing sources to target weights, with DataFrame functions only.

Every document gets a hash-random place in its source.  Prefix sums of word
counts along that order are cut at the source's exact budget.  The order is
split into ranges of the hash, so the sums of one large source are computed
in many tasks: running sums within each range, plus the totals of the ranges
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlog.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_epochs: int = 2,
                seed: int = 1, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                draw: Column | None = None) -> DataFrame:
    """One row per document: id, source, size, source_size, target, taken.

    Sources in code point order, null last, get ``weights`` in turn, and
    share ``share`` times all words by weight.  No target exceeds
    ``most_epochs`` times its source's size; what is left over is shared
    again by weight among the others.  ``taken`` is the number of words that
    the mix takes from the document: whole epochs first, then documents in
    hash order up to the budget, the last one in part.  A source's taken
    words add up to its target, rounded down.

    Null texts have size 0.  The order depends on id and size alone, so
    reruns agree; equal rows are interchangeable.  ``draw`` gives the value
    whose hash sets the order, where ids change from run to run.  No
    documents: no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_column) if draw is None else draw, F.lit(seed)).alias("place"))
    place = F.col("place")
    sized = sized.select("*", F.shiftrightunsigned(place, 64 - RANGE_BITS).alias("part")).checkpoint()
    ranges = sized.groupBy("source", "part").agg(F.sum("size").alias("words")).checkpoint()
    so_far = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "part", F.coalesce(F.sum("words").over(so_far), F.lit(0)).alias("earlier"))
    budgets = source_targets(sized, weights, share, most_epochs)
    plan = ranges.alias("r").join(budgets.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source"))).select(
        "r.*", "source_size", "target")

    in_range = Window.partitionBy("source", "part").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ordered = sized.withColumn("within", F.sum("size").over(in_range) - F.col("size"))
    rows = ordered.alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part")))
    return rows.select(F.col("id").alias(id_column), F.col("d.source").alias(source_column), "size", "source_size", "target",
                       _taken().alias("taken"))


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most_epochs: int) -> DataFrame:
    """source, source_size and target, from rows of (source, size).

    Works on one row per source.  Ordered by limit over weight, sources are
    filled to their limit for as long as the common level reaches it; the
    first level that doesn't is the one that all remaining sources share.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(every) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * most_epochs
    levels = sources.withColumns({"limit": limit, "ratio": limit / F.col("weight")}).withColumn(
        "level", (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        / F.sum("weight").over(after))
    shared = F.first(F.when(F.col("level") < F.col("ratio"), F.col("level")), ignorenulls=True).over(whole)
    return levels.select("source", "source_size",
                         F.least(F.col("limit").cast("double"), shared * F.col("weight")).alias("target"))


def _taken() -> Column:
    budget = F.floor("target")
    size, total = F.col("size"), F.col("source_size")
    epochs = F.when(total > 0, F.floor(budget / total)).otherwise(0)
    left = budget - epochs * total - F.col("earlier") - F.col("within")
    return (epochs * size + F.greatest(F.lit(0), F.least(size, left))).cast("long")


def materialise(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it; ``docs`` keeps its columns.

    The one document per source that the budget cuts counts as whole from
    half its words on.  Documents without words are left as they are, once.
    Ids must be unique: rows that share one are all taken as often as the most frequent.
    """
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(1).cast("int")
    wanted = mix.select(F.col(id_column).alias("mix_key"), times.alias("mix_times")).groupBy("mix_key").agg(
        F.max("mix_times").alias("mix_times")).where("mix_times > 0")
    rows = docs.join(wanted, docs[id_column].eqNullSafe(wanted.mix_key))
    return rows.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "mix_times")).alias("mix_copy")).drop("mix_copy")
