"""Activity over time: per-day, per-week and per-session rollups.

Every rollup first reduces rows to distinct ``(period, address)`` pairs or
per-pair partial aggregates, which Spark combines on the map side.  A node
that makes a large share of all requests therefore shrinks to one row per
period before any shuffle, and windows only ever run over per-period or
per-node summaries, never over one node's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlog.functions import DAY, floor_div, in_window, normalise_address, utc_day
from offerlog.schema import OFFER_COLS

# Start of week 0 of the retention cohorts: 2025-02-01 00:00 UTC.
WEEK_ORIGIN = 1738368000
WEEK = 7 * DAY


def _dated(requests: DataFrame) -> DataFrame:
    """Rows with a known event time, with the UTC day and normalised address."""
    return requests.filter(F.col("createdAt") != 0).select(
        "*", utc_day("createdAt").alias("day"), normalise_address("dproc").alias("node")
    )


def _strictly_inside_day(requests: DataFrame, closed: str = "neither") -> DataFrame:
    """Rows counted for their UTC day; with open bounds midnight counts for none."""
    start = floor_div(F.col("createdAt"), DAY) * F.lit(DAY)
    inside = in_window("createdAt", start, start + F.lit(DAY), closed)
    return requests.filter(inside).select(
        utc_day("createdAt").alias("day"), normalise_address("dproc").alias("node")
    )


def daily_active_nodes(requests: DataFrame, closed: str = "neither") -> DataFrame:
    """Distinct active nodes per UTC day, each request strictly inside its day."""
    pairs = _strictly_inside_day(requests, closed).distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("active_nodes"))


# Sketch sizes (log2 of the number of HLL buckets).  The relative standard
# error is about 1.04 / sqrt(2^k): 0.8% for the daily counts, 0.4% all time.
DAILY_SKETCH_LG_K = 14
TOTAL_SKETCH_LG_K = 16


def _counted(address: str | Column) -> Column:
    """The address with a leading character: sketches leave out empty strings."""
    return F.concat(F.lit("a"), address)


def approx_daily_active_nodes(requests: DataFrame, lg_k: int = DAILY_SKETCH_LG_K) -> DataFrame:
    """HyperLogLog estimate of the distinct active nodes per UTC day.

    Each task keeps one compact DataSketches HLL sketch per day and only
    sketches are shuffled; the set of days is exact.  Sketches of days or
    partitions can be merged later with ``hll_union_agg``.
    """
    return (
        _strictly_inside_day(requests)
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_counted("node"), lg_k)).cast("double").alias("active_nodes_est"))
    )


def approx_total_nodes(requests: DataFrame, lg_k: int = TOTAL_SKETCH_LG_K) -> DataFrame:
    """HyperLogLog estimate of the distinct normalised addresses, all time."""
    sketch = F.hll_sketch_agg(_counted(normalise_address("dproc")), lg_k)
    return requests.agg(F.hll_sketch_estimate(sketch).cast("double").alias("total_nodes_est"))


def _day_span(days: DataFrame) -> DataFrame:
    """Every UTC day from the first to the last day present, as ``day``."""
    spark = days.sparkSession
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "day date")
    lo = span["lo"].toordinal()
    n = span["hi"].toordinal() - lo + 1
    return spark.range(0, n).select(F.date_add(F.lit(span["lo"]), F.col("id").cast("int")).alias("day"))


def active_nodes_rolling_7d(requests: DataFrame, days: int = 7) -> DataFrame:
    """Distinct nodes active in the ``days`` days ending with each UTC day.

    Each distinct ``(node, day)`` pair is spread to the ``days`` days whose
    window contains it, so the shuffle grows by at most that factor.
    """
    pairs = _dated(requests).select("node", "day").distinct()
    spread = pairs.select(
        "node", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "day"
    ).select("node", F.date_add("day", F.col("k")).alias("day"), (F.col("k") == 0).alias("same_day"))
    counts = spread.groupBy("day").agg(
        F.countDistinct("node").alias("active_7d"),
        F.countDistinct(F.when(F.col("same_day"), F.col("node"))).alias("active_1d"),
    )
    span = _day_span(pairs)
    return span.join(counts, "day", "left").select(
        "day",
        F.coalesce("active_7d", F.lit(0)).cast("bigint").alias("active_7d"),
        F.coalesce("active_1d", F.lit(0)).cast("bigint").alias("active_1d"),
    )


def node_activity_sessions(requests: DataFrame, gap: int = 21600) -> DataFrame:
    """Sessions of continuous activity per node, split where a gap exceeds ``gap`` s.

    Rows are first reduced to per-node time cells ``gap`` seconds wide.  No
    split can fall inside a cell, and a node has at most one cell per
    ``gap`` seconds of its history, so the per-node window that stitches
    cells into sessions is bounded by time span, not by request count.
    """
    width = max(int(gap), 1)
    cells = (
        _dated(requests)
        .groupBy("node", floor_div(F.col("createdAt"), width).alias("cell"))
        .agg(F.min("createdAt").alias("t0"), F.max("createdAt").alias("t1"), F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("node").orderBy("cell")
    starts = cells.withColumn(
        "new_session",
        F.when(F.lag("t1").over(w).isNull() | (F.col("t0") - F.lag("t1").over(w) > F.lit(gap)), 1).otherwise(0),
    ).withColumn("session", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("node", "session").agg(
        F.min("t0").alias("session_start"), F.max("t1").alias("session_end"), F.sum("n").alias("requests")
    ).select(F.col("node").alias("dproc"), "session_start", "session_end", F.col("requests").cast("bigint"))


def daily_capacity_offered(requests: DataFrame) -> DataFrame:
    """Resources offered per UTC day, each node once with its last offer of the day."""
    last = _dated(requests).groupBy("day", "node").agg(
        *[F.max_by(c, "dpRequestId").alias(c) for c in OFFER_COLS[:4]]
    )
    return last.groupBy("day").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum("cpuRequest").cast("bigint").alias("cpu"),
        F.sum("memoryRequest").cast("bigint").alias("memory"),
        F.sum("storageRequest").cast("bigint").alias("storage"),
        F.sum("bandwidthRequest").cast("bigint").alias("bandwidth"),
    )


def daily_reports_backfill(requests: DataFrame) -> DataFrame:
    """Every past daily report at once, each with the summary as of its day's end.

    Rows reduce to one partial summary per ``(node, day)``; running
    aggregates over a node's days then give the summary at each day's end.
    ``createdAt`` of 0 falls on 1970-01-01 and so precedes every day.
    """
    day_start = floor_div(F.col("createdAt"), DAY) * F.lit(DAY)
    per_day = (
        requests.select(
            normalise_address("dproc").alias("node"),
            utc_day("createdAt").alias("day"),
            (F.col("createdAt") != day_start).alias("inside"),
            "dpRequestId",
            "status",
            "createdAt",
            "cpuRequest",
            "memoryRequest",
        )
        .groupBy("node", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("dpRequestId").alias("max_index"),
            F.max("status").alias("max_status"),
            F.max("createdAt").alias("max_created"),
            F.max_by("cpuRequest", "dpRequestId").alias("cpu"),
            F.max_by("memoryRequest", "dpRequestId").alias("mem"),
            F.max("inside").alias("active"),
        )
    )
    w = Window.partitionBy("node").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.struct("max_index", "cpu", "mem")).over(w)
    running = per_day.select(
        "day",
        "node",
        "active",
        F.sum("n").over(w).alias("nodes_count"),
        F.max("max_index").over(w).alias("dpRequestId"),
        F.max("max_status").over(w).alias("status"),
        F.max("max_created").over(w).alias("updated_at"),
        latest.alias("latest"),
    )
    return running.filter("active").select(
        "day",
        F.col("node").alias("dproc"),
        "dpRequestId",
        "status",
        "updated_at",
        F.col("nodes_count").cast("bigint"),
        F.col("latest.cpu").alias("cpuRequest"),
        F.col("latest.mem").alias("memoryRequest"),
    )


def daily_request_counts(requests: DataFrame) -> DataFrame:
    """Requests, distinct nodes and the busiest node's share per UTC day."""
    per_node = _dated(requests).groupBy("day", "node").agg(F.count(F.lit(1)).alias("n"))
    return per_node.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("nodes"),
        (F.max("n") / F.sum("n")).cast("double").alias("hot_share"),
    )


def new_nodes_per_day(requests: DataFrame) -> DataFrame:
    """Nodes whose first request falls on each UTC day, with the running total."""
    first = _dated(requests).groupBy("node").agg(F.min("createdAt").alias("first_seen"))
    per_day = first.groupBy(utc_day("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("new_nodes"))
    running = F.sum("new_nodes").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return per_day.select("day", "new_nodes", running.cast("bigint").alias("cumulative_nodes"))


def node_retention_weekly(requests: DataFrame, origin: int = WEEK_ORIGIN) -> DataFrame:
    """Weekly cohorts by first activity and their activity in later weeks."""
    week = floor_div(F.col("createdAt") - F.lit(origin), WEEK)
    weeks = _dated(requests).select("node", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("node"))
    offsets = weeks.withColumn("cohort", cohort).withColumn("week_offset", F.col("week") - F.col("cohort"))
    active = offsets.groupBy("cohort", "week_offset").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "week_offset", size.alias("cohort_size"), "active").select(
        F.col("cohort").cast("bigint"),
        F.col("week_offset").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        F.col("active").cast("bigint"),
    )


def late_arrivals_by_day(requests: DataFrame, late_after: int = DAY) -> DataFrame:
    """Ingest delay statistics per UTC event day."""
    lag = F.col("local_created_at") - F.col("createdAt")
    return _dated(requests).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(lag > F.lit(late_after)).alias("late_requests"),
        F.max(lag).alias("max_lag"),
        F.count_if(lag < 0).alias("negative_lag"),
    )


def ingest_lag_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of ingest delay per UTC day.

    ``percentile_approx`` keeps a bounded sketch per day and task; with the
    default accuracy the rank error is at most 1/10000 of the day's rows.
    """
    lag = (F.col("local_created_at") - F.col("createdAt")).alias("lag")
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        _dated(requests)
        .select("day", lag)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
        .select(
            "day",
            "requests",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def offer_value_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of each offered resource.

    One pass computes a sketch per column; the one-row result is then
    unpivoted to one row per resource.
    """
    probs = [0.25, 0.5, 0.75, 0.99]
    one = requests.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.percentile_approx(c, probs, accuracy).alias(c) for c in OFFER_COLS],
    )
    stacked = one.select(
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("resource"), F.col(c).alias("q")) for c in OFFER_COLS])
        ).alias("r"),
    )
    return stacked.select(
        F.col("r.resource").alias("resource"),
        "rows",
        *[F.col("r.q")[i].cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )
