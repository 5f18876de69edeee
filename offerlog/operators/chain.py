"""Block heights, log length and the per-run sync bookkeeping.

Observations ``(block_number, request_count)`` say how long the log was at
a block.  Several questions are as-of lookups: the largest count seen at or
before a probe block.  ``max_as_of`` answers them for any number of probes
without pairing probes with observations: observations are bucketed by
block range, a running maximum inside each bucket serves the probe's own
bucket, and a small dense table of per-bucket prefix maxima serves
everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlog.functions import floor_div, idiv
from offerlog.functions import lookback_block as lookback_expr
from offerlog.operators.sequence import StoreBounds, store_bounds

# Upper bound on the number of buckets, and so on the rows of the dense
# prefix table that is broadcast to the probes.
MAX_BUCKETS = 1 << 16


def max_as_of(probes: DataFrame, probe_keys: list[str], probe_col: str, obs: DataFrame, key_col: str,
              value_col: str, out_col: str = "as_of_max", strict: bool = False) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over ``obs`` rows with key <= probe.

    ``probe_keys`` identify a probe row.  With ``strict`` the condition is
    key < probe.  The result is NULL where no observation qualifies.
    """
    span = obs.agg(F.min(key_col).alias("lo"), F.max(key_col).alias("hi")).first()
    if span["lo"] is None:
        return probes.withColumn(out_col, F.lit(None).cast("bigint"))
    lo, hi = int(span["lo"]), int(span["hi"])
    width = max(1, -(-(hi - lo + 1) // MAX_BUCKETS))
    n_buckets = (hi - lo) // width + 1
    spark = probes.sparkSession

    def bucket(c):
        return floor_div(c - F.lit(lo), width)

    o = obs.select(F.col(key_col).alias("_k"), F.col(value_col).cast("bigint").alias("_v")).filter(
        F.col("_k").isNotNull()
    ).groupBy("_k").agg(F.max("_v").alias("_v"))  # a key observed very often becomes one row
    per_bucket = o.groupBy(bucket(F.col("_k")).alias("_b")).agg(F.max("_v").alias("_bmax"))
    dense = spark.range(0, n_buckets).withColumnRenamed("id", "_b").join(per_bucket, "_b", "left")
    prefix = dense.select(
        (F.col("_b") + 1).alias("_pb"),
        F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)).alias("_before"),
    )

    keys = [F.col(k).alias(f"_key{i}") for i, k in enumerate(probe_keys)]
    key_names = [f"_key{i}" for i in range(len(probe_keys))]
    p = probes.select(*keys, F.col(probe_col).alias("_k"))
    p = p.withColumn(
        "_pb",
        F.when(F.col("_k") < F.lit(lo), F.lit(None)).otherwise(F.least(bucket(F.col("_k")), F.lit(n_buckets))),
    )
    # Probes past the last bucket see every observation through the prefix table.
    tagged = p.filter(F.col("_pb") < F.lit(n_buckets)).select(
        F.col("_pb").alias("_b"), "_k", F.lit(None).cast("bigint").alias("_v"), F.lit(1).alias("_probe"), *key_names
    ).unionByName(
        o.select(bucket(F.col("_k")).alias("_b"), "_k", "_v", F.lit(0).alias("_probe"),
                 *[F.lit(None).cast(probes.schema[k].dataType).alias(n) for k, n in zip(probe_keys, key_names)])
    )
    tie = F.col("_probe").desc() if strict else F.col("_probe").asc()
    running = F.max("_v").over(
        Window.partitionBy("_b").orderBy(F.col("_k").asc(), tie).rowsBetween(Window.unboundedPreceding, 0)
    )
    inside = tagged.withColumn("_inside", running).filter(F.col("_probe") == 1).select(*key_names, "_inside")
    found = (
        p.join(inside, key_names, "left")
        .join(F.broadcast(prefix), "_pb", "left")
        .select(*key_names, F.greatest(F.col("_inside"), F.col("_before")).alias(out_col))
    )
    renamed = found.select(*[F.col(n).alias(k) for k, n in zip(probe_keys, key_names)], out_col)
    return probes.join(renamed, probe_keys, "left")


def _latest_block(block_counts: DataFrame) -> int | None:
    return block_counts.agg(F.max("block_number").alias("m")).first()["m"]


def _with_head(runs: DataFrame, block_counts: DataFrame) -> DataFrame:
    latest = _latest_block(block_counts)
    return runs.withColumn("head", F.coalesce(F.col("head_block"), F.lit(latest).cast("bigint")))


def count_as_of_block(runs: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Log length at each run's head block (the latest block when NULL)."""
    probes = _with_head(runs, block_counts).select("run_id", F.col("head").alias("probe_block"))
    found = max_as_of(probes, ["run_id"], "probe_block", block_counts, "block_number", "request_count", "request_count")
    return found.select("run_id", "probe_block", F.coalesce("request_count", F.lit(0)).cast("bigint").alias("request_count"))


def lookback_block(runs: DataFrame, block_counts: DataFrame, block_seconds: float = 6.5) -> DataFrame:
    """Block a cold start reads the log length at, per run."""
    return _with_head(runs, block_counts).select(
        "run_id", "head", lookback_expr("head", "lookback_hours", block_seconds).alias("lookback_block")
    )


def resume_point(runs: DataFrame, block_counts: DataFrame, requests: DataFrame,
                 block_seconds: float = 6.5, bounds: StoreBounds | None = None) -> DataFrame:
    """Where each run starts fetching and where its gap search starts.

    With stored rows a run resumes at the largest stored index.  A run on
    an empty store starts at 0 when told to start from zero, else at the
    log length seen at its lookback block.  The gap floor is 0 from zero,
    else the smallest stored index, else that same count.
    """
    bounds = bounds or store_bounds(requests)
    probes = lookback_block(runs, block_counts, block_seconds).join(
        runs.select("run_id", "from_zero"), "run_id"
    )
    found = max_as_of(probes, ["run_id"], "lookback_block", block_counts, "block_number", "request_count", "count_at_lookback")
    at_lookback = F.coalesce(F.col("count_at_lookback"), F.lit(0)).cast("bigint")
    if bounds.empty:
        start = F.when(F.col("from_zero"), F.lit(0).cast("bigint")).otherwise(at_lookback)
        floor = start
    else:
        start = F.lit(bounds.max_index).cast("bigint")
        floor = F.when(F.col("from_zero"), F.lit(0).cast("bigint")).otherwise(F.lit(bounds.min_index).cast("bigint"))
    return found.select("run_id", "lookback_block", start.alias("start_id"), floor.alias("gap_floor"))


def sync_progress(runs: DataFrame, block_counts: DataFrame, requests: DataFrame,
                  bounds: StoreBounds | None = None) -> DataFrame:
    """Whole-percent progress of the store against each run's log length.

    ``cur`` is the larger of the row count and the largest stored index.
    The percentage is an exact integer ceiling; while 1000 or more records
    remain it is shown one lower, never below 0.
    """
    bounds = bounds or store_bounds(requests)
    cur = 0 if bounds.empty else max(bounds.rows, int(bounds.max_index))
    counts = count_as_of_block(runs, block_counts)
    n = F.col("request_count")
    c = F.lit(cur).cast("bigint")
    ceil_pct = idiv(F.lit(100) * c + n - 1, n)
    pct = F.when((n == 0) | (c == 0), F.lit(0)).otherwise(
        F.when(n - c >= 1000, F.greatest(ceil_pct - 1, F.lit(0))).otherwise(ceil_pct)
    )
    return counts.select(
        "run_id", n.alias("source_count"), c.alias("cur"), pct.cast("bigint").alias("pct")
    )


def previous_utc_day(runs: DataFrame) -> DataFrame:
    """Epoch bounds of the UTC day before each run's start."""
    t = F.unix_seconds("started_at")
    end = t - F.pmod(t, F.lit(86400))
    return runs.select("run_id", (end - 86400).alias("day_start"), end.alias("day_end"))


def block_count_anomalies(block_counts: DataFrame) -> DataFrame:
    """Observations lower than a count already seen at an earlier block."""
    pairs = block_counts.select("block_number", "request_count").distinct()
    found = max_as_of(pairs, ["block_number", "request_count"], "block_number", pairs, "block_number", "request_count",
                      "max_earlier_count", strict=True)
    return found.filter(F.col("max_earlier_count") > F.col("request_count")).select(
        "block_number", "request_count", "max_earlier_count"
    )


def block_time_fit(block_counts: DataFrame) -> DataFrame:
    """Observed seconds per block: least-squares slope of time on height."""
    pairs = block_counts.select(
        "block_number", (F.unix_micros("observed_at") / F.lit(1_000_000.0)).alias("t")
    ).distinct()
    return pairs.agg(
        F.count(F.lit(1)).alias("observations"),
        F.regr_slope("t", "block_number").alias("seconds_per_block"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
