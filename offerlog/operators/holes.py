"""How long the holes of the stored sequence have been open.

A sync run searches for holes between a floor and the largest index that it
knows, so it is an interval of indexes.  How many runs found a hole is the
number of intervals that cover it.  Sorting all ends of the intervals gives
stretches of indexes with one answer each; holes look up their stretch, and
no hole is ever paired with a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlog.operators.chain import max_as_of
from offerlog.operators.sequence import missing_request_ids


def hole_age_report(requests: DataFrame, runs: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per missing index: ``runs_missing``, ``first_missing`` and ``age_seconds``.

    A run knows the rows stored before its start, and found the missing
    indexes from its floor (0 when told to start from zero, else the
    smallest known index) up to the largest known one.  ``first_missing`` is
    the start of the first run that found the index.  ``as_of``, a UTC time,
    defaults to the newest start; later runs don't count.
    """
    started = runs.select("run_id", "started_at", "from_zero")
    now = started.agg(F.max("started_at")) if as_of is None else runs.sparkSession.range(1).select(F.lit(as_of).cast("timestamp"))
    now = F.lit(now.first()[0]).cast("timestamp")
    known = _known_range(requests, started.filter(F.col("started_at") <= now))

    # Later runs know more, so the runs of one kind that found an index are always the latest ones.
    latest = Window.partitionBy("from_zero").orderBy(F.desc("started_at"))
    nth = known.select("from_zero", "started_at", F.row_number().over(latest).alias("n"))
    stretches = _stretches(known)
    for kind, count in ((True, "zero_runs"), (False, "other_runs")):
        first = nth.filter(F.col("from_zero") == kind).select(F.col("n").alias(count), F.col("started_at").alias(f"first_{count}"))
        stretches = stretches.join(first, count, "left")
    stretches = stretches.select("start", (F.col("zero_runs") + F.col("other_runs")).alias("runs_missing"),
                                 F.least("first_zero_runs", "first_other_runs").alias("first_missing"))

    holes = max_as_of(missing_request_ids(requests), ["dpRequestId"], "dpRequestId", stretches, "start", "start", "start")
    age = F.floor((F.unix_micros(now) - F.unix_micros("first_missing")) / 1_000_000).cast("bigint")
    return holes.join(stretches, "start", "left").select(
        "dpRequestId", F.coalesce("runs_missing", F.lit(0)).cast("bigint").alias("runs_missing"), "first_missing", age.alias("age_seconds"))


def _known_range(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs that know any row, each with the interval [floor, end) of indexes that it searched."""
    stored = requests.groupBy("local_created_at").agg(F.max("dpRequestId").alias("high"), (-F.min("dpRequestId")).alias("low")).checkpoint()
    probes = runs.withColumn("second", F.ceil(F.unix_micros("started_at") / 1_000_000))
    for value in ("high", "low"):
        probes = max_as_of(probes, ["run_id"], "second", stored, "local_created_at", value, value, strict=True)
    floor = F.when(F.col("from_zero"), F.lit(0)).otherwise(-F.col("low"))
    return probes.filter("high is not null").select("started_at", "from_zero", floor.alias("floor"), F.col("high").alias("end")).checkpoint()


def _stretches(known: DataFrame) -> DataFrame:
    """(start, zero_runs, other_runs): from ``start`` on, so many runs of each kind found what is missing; at most two rows a run."""
    ends = known.select(F.col("floor").alias("start"), "from_zero", F.lit(1).alias("change")).union(known.select("end", "from_zero", F.lit(-1)))
    one = lambda kind: F.sum(F.when(F.col("from_zero") == kind, F.col("change")).otherwise(0))
    changes = ends.groupBy("start").agg(one(True).alias("zero"), one(False).alias("other"))
    so_far = Window.orderBy("start")
    return changes.select("start", F.sum("zero").over(so_far).alias("zero_runs"), F.sum("other").over(so_far).alias("other_runs")).checkpoint()
