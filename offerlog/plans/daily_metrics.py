"""The dashboard's daily activity table, kept current after every sync.

Late and refilled records change past days, and an old record can move the
day on which a node first appeared.  The table is therefore brought up to
date in two steps that can be repeated at any time:

1. Every part of the store is summed up once, as requests per day and node.
   These sums are never touched again.
2. Days whose number of requests in the sums differs from the table are
   counted anew from the sums, and only days whose metrics changed are
   rewritten.

A run that stopped half-way leaves nothing wrong behind: the next one finds
the missing sums and the stale days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlog.functions import normalise_address, utc_day
from offerlog.sinks import files
from offerlog.sinks.partitions import overwrite_partitions, read_partitions
from offerlog.sinks.store import RequestStore, append_new_requests

SUMS = "day date, dproc string, requests bigint, part string"
METRICS = "requests bigint, nodes bigint, new_nodes bigint, day date"


def refresh_daily_metrics(store: RequestStore, batch: DataFrame, folder: str, name: str | None = None) -> DataFrame:
    """Append ``batch`` to the store and bring the metrics table in ``folder`` up to date.

    Returns one row per day: ``requests``, distinct ``nodes``, ``new_nodes``
    (whose first request of all falls on that day) and ``added``, the requests that
    this run added.  Requests without a time are ignored.
    """
    update_daily_metrics(store, folder)
    added = append_new_requests(store, batch, name).filter("createdAt <> 0").groupBy(utc_day("createdAt").alias("day")).agg(F.count("*").alias("added"))
    metrics = update_daily_metrics(store, folder)
    return metrics.join(added, "day", "left").select("day", "requests", "nodes", "new_nodes", F.coalesce("added", F.lit(0)).alias("added"))


def update_daily_metrics(store: RequestStore, folder: str) -> DataFrame:
    """The metrics table in ``folder`` after rewriting the days that the store has changed."""
    spark, folder = store.spark, folder.rstrip("/")
    sums = _sum_new_parts(store, f"{folder}/sums")
    held = read_partitions(spark, f"{folder}/metrics", METRICS)
    totals = sums.groupBy("day").agg(F.sum("requests").alias("total"))
    stale = totals.join(held, "day", "left").filter(~F.col("total").eqNullSafe(F.col("requests"))).select("day")
    counted = sums.join(stale, "day", "left_semi").groupBy("day").agg(F.sum("requests").alias("requests"), F.count_distinct("dproc").alias("nodes"))
    first_days = sums.groupBy("dproc").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new_nodes"))

    now = held.select("day", "requests", "nodes").join(counted.select("day"), "day", "left_anti").unionByName(counted)
    now = now.join(first_days, "day", "left").select("requests", "nodes", F.coalesce("new_nodes", F.lit(0)).alias("new_nodes"), "day")
    changed = now.exceptAll(held).checkpoint()
    if not changed.isEmpty():
        overwrite_partitions(changed, f"{folder}/metrics", "day")
    return read_partitions(spark, f"{folder}/metrics", METRICS)


def _sum_new_parts(store: RequestStore, folder: str) -> DataFrame:
    """Requests per day and node of every store part; each part is read the first time only."""
    paths = {f"base-{i}": path for i, path in enumerate(store.base)} | {path.rsplit("/", 1)[-1]: path for path in store.committed_parts()}
    done = {name.removeprefix("part=") for name in files.list_dirs(store.spark, folder)}
    new = [store.spark.read.schema("dproc string, createdAt bigint").parquet(path).withColumn("part", F.lit(name)) for name, path in paths.items() if name not in done]
    if new:
        rows = reduce(DataFrame.union, new).filter("createdAt <> 0")
        sums = rows.groupBy(utc_day("createdAt").alias("day"), normalise_address("dproc").alias("dproc"), "part").agg(F.count("*").alias("requests"))
        overwrite_partitions(sums.select("day", "dproc", "requests", "part"), folder, "part")
    return read_partitions(store.spark, folder, SUMS)
