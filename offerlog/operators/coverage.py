"""How much of a daily report a sync without a store would cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlog.functions import DAY, floor_div, lookback_block, normalise_address
from offerlog.operators.chain import max_as_of


def cold_start_coverage(records: DataFrame, runs: DataFrame, block_counts: DataFrame, hours: Sequence[int] = (12, 24, 36, 48, 72),
                        block_seconds: float = 6.5) -> DataFrame:
    """Per run and lookback setting, the active nodes that its first report would show.

    A run that starts with an empty store fetches the log from its length
    ``hours`` before the head block on.  It then knows a node as active if
    the node's newest record of the reported day lies in that range.  So
    nodes are counted per day and stretch between two such starting points,
    and no node is paired with a run.
    """
    seen = block_counts.select(F.unix_micros("observed_at").alias("at"), "block_number", "request_count").checkpoint()
    started = runs.select("run_id", "head_block", F.unix_micros("started_at").alias("at"))
    probes = max_as_of(started, ["run_id"], "at", seen, "at", "block_number", "newest")
    day = floor_div(floor_div(F.col("at"), 1_000_000), DAY) - 1
    probes = probes.select("run_id", F.coalesce("head_block", "newest", F.lit(0)).alias("head"), day.alias("day"),
                           F.explode(F.array(*map(F.lit, hours))).alias("hours"))
    probes = probes.withColumn("block", lookback_block("head", "hours", block_seconds)).checkpoint()
    for block, length in (("block", "first_index"), ("head", "length")):
        probes = max_as_of(probes, ["run_id", "hours"], block, seen, "block_number", "request_count", length).na.fill(0, [length])
    probes = probes.checkpoint()

    levels = probes.groupBy("day").agg(F.array_sort(F.collect_set("first_index")).alias("starts"))
    inside = records.filter(F.pmod("createdAt", F.lit(DAY)) != 0).select(
        floor_div(F.col("createdAt"), DAY).alias("day"), normalise_address("dproc").alias("node"), "dpRequestId")
    newest = inside.join(levels.select("day"), "day", "left_semi").groupBy("day", "node").agg(F.max("dpRequestId").alias("newest"))
    level = F.size(F.filter("starts", lambda start: start <= F.col("newest")))
    counts = newest.join(levels, "day").groupBy("day", level.alias("level")).agg(F.count(F.lit(1)).alias("nodes"))

    every = levels.select("day", "starts", F.explode(F.sequence(F.lit(0), F.size("starts"))).alias("level")).join(counts, ["day", "level"], "left")
    of_day = Window.partitionBy("day")
    total = lambda over: F.coalesce(F.sum("nodes").over(over), F.lit(0))
    found = every.select("day", F.get("starts", F.col("level") - 1).alias("first_index"),
                         total(of_day.orderBy(F.desc("level"))).alias("reported_nodes"), total(of_day).alias("active_nodes"))
    return probes.join(found, ["day", "first_index"]).select(
        "run_id", "hours", "first_index", (F.col("length") - F.col("first_index")).alias("to_fetch"), "reported_nodes", "active_nodes")
