"""The stored index sequence: watermarks, counts, holes and fetch ranges.

The log is dense and zero-based, so the store's holes are the integers
between its smallest and largest index that no stored row has.  Holes are
found from the stored ids alone: ids are bucketed by range, ``lead`` runs
inside each bucket, and the last id of a bucket looks up the first id of
the next non-empty bucket in a small per-bucket table.  The work grows
with the stored rows and the missing ids, never with one task's share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlog.functions import floor_div
from offerlog.operators.bitmaps import index_bitmaps, with_membership

# Width, in ids, of the ranges that hole finding sorts independently.
BUCKET_IDS = 1 << 17
# Longest piece of a run that one task expands into single ids.
PIECE_IDS = 1 << 16

RUN_SCHEMA = T.StructType([T.StructField("first_id", T.LongType()), T.StructField("last_id", T.LongType())])
ID_SCHEMA = T.StructType([T.StructField("dpRequestId", T.LongType())])


@dataclass(frozen=True)
class StoreBounds:
    """Scalar statistics of the stored sequence, from one aggregation."""

    min_index: int | None
    max_index: int | None
    max_id: int | None
    rows: int

    @property
    def empty(self) -> bool:
        return self.rows == 0


def store_bounds(requests: DataFrame) -> StoreBounds:
    row = requests.agg(
        F.min("dpRequestId").alias("lo"),
        F.max("dpRequestId").alias("hi"),
        F.max("id").alias("max_id"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return StoreBounds(row["lo"], row["hi"], row["max_id"], int(row["n"]))


def high_watermark(requests: DataFrame) -> DataFrame:
    """Largest stored log index and row id; NULL on an empty store."""
    return requests.agg(
        F.max("dpRequestId").alias("max_dpRequestId"), F.max("id").alias("max_id")
    )


def low_watermark(requests: DataFrame) -> DataFrame:
    """Smallest stored log index, the floor of the gap search."""
    return requests.agg(F.min("dpRequestId").alias("min_dpRequestId"))


def request_count(requests: DataFrame) -> DataFrame:
    """Number of stored requests."""
    return requests.agg(F.count(F.lit(1)).alias("request_count"))


def missing_request_count(requests: DataFrame) -> DataFrame:
    """The quick gap measure ``max(id) - count(id)``; 0 on an empty store.

    Ids start at 1, so indexes below the smallest stored one count too.
    """
    return requests.agg(
        (F.coalesce(F.max("id"), F.lit(0).cast("bigint")) - F.count(F.lit(1))).alias("missing_count")
    )


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def gap_runs(ids: DataFrame, lo: int | None, hi: int | None, id_col: str = "dpRequestId",
             bucket_ids: int = BUCKET_IDS) -> DataFrame:
    """Maximal runs ``[first_id, last_id]`` of integers in ``[lo, hi]`` absent from ``ids``.

    Two sentinels, ``lo - 1`` and ``hi + 1``, close the range so that holes
    at either end are found like any other.  Repeated ids are harmless.
    """
    spark = ids.sparkSession
    if lo is None or hi is None or lo > hi:
        return _empty(spark, RUN_SCHEMA)
    base = lo - 1
    points = ids.select(F.col(id_col).cast("bigint").alias("v")).filter(
        (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))
    )
    sentinels = spark.createDataFrame([(base,), (hi + 1,)], "v bigint")
    points = points.unionByName(sentinels).withColumn(
        "b", floor_div(F.col("v") - F.lit(base), bucket_ids)
    )
    within = points.withColumn("nxt", F.lead("v").over(Window.partitionBy("b").orderBy("v")))
    firsts = points.groupBy("b").agg(F.min("v").alias("first_v"))
    next_first = firsts.select(
        "b", F.lead("first_v").over(Window.orderBy("b")).alias("next_bucket_first")
    )
    nxt = F.coalesce(F.col("nxt"), F.col("next_bucket_first"))
    return (
        within.join(next_first, "b")
        .filter(nxt - F.col("v") > 1)
        .select((F.col("v") + 1).alias("first_id"), (nxt - 1).alias("last_id"))
    )


# Most buckets a running total splits its key range into; the table of
# bucket prefixes has at most this many rows and is broadcast.
MAX_PREFIX_BUCKETS = 1 << 16


def running_totals(df: DataFrame, order_col: str, sum_col: str, max_col: str) -> DataFrame:
    """Add the running sum of ``sum_col`` and running max of ``max_col`` in ``order_col`` order.

    ``order_col`` is an integer key, unique per row; the totals of a row
    include the row itself and every row with a smaller key.  Instead of
    one window over the whole table (a single task), keys are cut into at
    most ``MAX_PREFIX_BUCKETS`` ranges: a window runs inside each range and
    a small table of totals over all earlier ranges, broadcast, adds the
    rest.  NULLs are skipped by both totals.
    """
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return df.withColumn("running_sum", F.lit(None).cast("bigint")).withColumn(
            "running_max", F.lit(None).cast(df.schema[max_col].dataType)
        )
    width = max(1, -(-(hi - lo + 1) // MAX_PREFIX_BUCKETS))
    bucketed = df.withColumn("_b", floor_div(F.col(order_col) - F.lit(lo), width))
    inside = Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        bucketed.groupBy("_b")
        .agg(F.sum(sum_col).alias("_s"), F.max(max_col).alias("_m"))
        .select("_b", F.sum("_s").over(earlier).alias("_ps"), F.max("_m").over(earlier).alias("_pm"))
    )
    return (
        bucketed.withColumn("_rs", F.sum(sum_col).over(inside))
        .withColumn("_rm", F.max(max_col).over(inside))
        .join(F.broadcast(prefix), "_b")
        .withColumn("running_sum", (F.coalesce(F.col("_ps"), F.lit(0)) + F.coalesce(F.col("_rs"), F.lit(0))).cast("bigint"))
        .withColumn("running_max", F.greatest("_pm", "_rm"))
        .drop("_b", "_rs", "_rm", "_ps", "_pm")
    )


def expand_runs(runs: DataFrame, out_col: str = "dpRequestId", piece_ids: int = PIECE_IDS) -> DataFrame:
    """One row per id of each run, with the run's other columns.

    Runs are first cut into pieces of at most ``piece_ids`` ids and the
    pieces are spread over tasks by hash, so one very long run does not
    land in a single task.
    """
    n_pieces = floor_div(F.col("last_id") - F.col("first_id"), piece_ids)
    pieces = (
        runs.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), n_pieces)))
        .withColumn("_p_first", F.col("first_id") + F.col("_k") * F.lit(piece_ids))
        .withColumn("_p_last", F.least(F.col("last_id"), F.col("_p_first") + F.lit(piece_ids - 1)))
        .repartition("_p_first")
    )
    carried = [c for c in runs.columns if c != "last_id"]
    ids = pieces.select(F.explode(F.sequence("_p_first", "_p_last")).alias(out_col), *carried)
    return ids if len(carried) > 1 else ids.drop("first_id")


def missing_id_runs(requests: DataFrame) -> DataFrame:
    """Holes between the smallest and largest stored index, as maximal runs."""
    bounds = store_bounds(requests)
    runs = gap_runs(requests, bounds.min_index, bounds.max_index)
    return runs.withColumn("length", F.col("last_id") - F.col("first_id") + 1)


def missing_request_ids(requests: DataFrame, lo: int | None = None, source_count: int | None = None,
                        bounds: StoreBounds | None = None) -> DataFrame:
    """Every index in ``[lo, hi]`` absent from the store.

    ``lo`` defaults to the smallest stored index; ``hi`` is the largest
    stored index, or ``source_count - 1`` to include the unfetched tail.
    An empty store has no missing ids.
    """
    bounds = bounds or store_bounds(requests)
    if bounds.empty:
        return _empty(requests.sparkSession, ID_SCHEMA)
    lo = bounds.min_index if lo is None else lo
    hi = bounds.max_index if source_count is None else source_count - 1
    return expand_runs(gap_runs(requests, lo, hi))


def missing_ids_page(requests: DataFrame, cursor: int | None = None, per_page: int = 30,
                     bounds: StoreBounds | None = None) -> DataFrame:
    """The ``per_page`` smallest missing ids ``>= cursor``, with the next cursor.

    Only the first ``per_page`` runs at or after the cursor can contribute,
    so just those are expanded; each task keeps its own first runs.
    """
    bounds = bounds or store_bounds(requests)
    schema = T.StructType([T.StructField("dpRequestId", T.LongType()), T.StructField("next_cursor", T.LongType())])
    if bounds.empty:
        return _empty(requests.sparkSession, schema)
    cursor = bounds.min_index if cursor is None else cursor
    runs = (
        gap_runs(requests, max(cursor, bounds.min_index), bounds.max_index)
        .orderBy("first_id")
        .limit(per_page)
        .withColumn("last_id", F.least(F.col("last_id"), F.col("first_id") + F.lit(per_page - 1)))
    )
    ids = runs.select(F.explode(F.sequence("first_id", "last_id")).alias("dpRequestId"))
    page = ids.orderBy("dpRequestId").limit(per_page)
    return page.withColumn("next_cursor", F.max("dpRequestId").over(Window.partitionBy()) + 1)


def latest_log_length(block_counts: DataFrame) -> int:
    """Largest count seen at the largest block number; 0 with no observation."""
    row = block_counts.agg(F.max(F.struct("block_number", "request_count")).alias("m")).first()
    return 0 if row["m"] is None or row["m"]["request_count"] is None else int(row["m"]["request_count"])


def request_id_range(requests: DataFrame, block_counts: DataFrame, chunk_size: int = 30,
                     num_partitions: int | None = None) -> DataFrame:
    """The indexes the next fetch covers, ``[start, count)`` in chunks.

    ``start`` is the largest stored index (fetched again on purpose, the
    overlap is absorbed by the append) or 0 on an empty store; ``count`` is
    the current log length.  ``spark.range`` generates the ids in parallel.
    """
    spark = requests.sparkSession
    bounds = store_bounds(requests)
    start = 0 if bounds.empty else int(bounds.max_index)
    count = latest_log_length(block_counts)
    parts = num_partitions or spark.sparkContext.defaultParallelism
    ids = spark.range(start, max(start, count), numPartitions=parts).withColumnRenamed("id", "dpRequestId")
    return ids.withColumn("chunk", floor_div(F.col("dpRequestId") - F.lit(start), chunk_size))


def lookup_requests(requests: DataFrame, ids: DataFrame, id_col: str = "dpRequestId") -> DataFrame:
    """For each distinct id of ``ids``, whether the store holds it.

    The stored indexes are packed into bitmaps where they are read, so the
    shuffle carries about a bit per stored index and never a single one.
    """
    wanted = ids.select(F.col(id_col).alias("dpRequestId")).filter(F.col("dpRequestId").isNotNull()).distinct()
    return with_membership(wanted, index_bitmaps(requests), "found")


def ranked_missing_ids(runs: DataFrame, bucket_ids: int = BUCKET_IDS) -> DataFrame:
    """Expand runs into ids with their 1-based rank among all missing ids.

    The rank is the number of missing ids before the run plus the position
    inside it.  Missing ids before a run are summed per id range in a small
    table of range totals and, within the run's own range, by a window
    partitioned by that range, so no step orders all runs in one task.
    """
    with_b = runs.withColumn("length", F.col("last_id") - F.col("first_id") + 1).withColumn(
        "b", floor_div(F.col("first_id"), bucket_ids)
    )
    totals = with_b.groupBy("b").agg(F.sum("length").alias("total"))
    before = totals.select(
        "b",
        F.coalesce(
            F.sum("total").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before_bucket"),
    )
    inside = F.coalesce(
        F.sum("length").over(Window.partitionBy("b").orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = with_b.withColumn("inside", inside).join(before, "b").select(
        "first_id", "last_id", (F.col("before_bucket") + F.col("inside")).alias("offset")
    )
    ids = expand_runs(offsets, "dpRequestId")
    rank = F.col("offset") + F.col("dpRequestId") - F.col("first_id") + 1
    return ids.select("dpRequestId", rank.alias("rank"))
