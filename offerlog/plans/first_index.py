"""The first run: index the whole log into an empty store.

Fetching a long log takes hours, so it is done in ranges.  What a range's
calls returned is written down before its records are stored.  A run that
was stopped reads those results again instead of repeating the calls, and
goes on with the first range that has none.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlog.functions import floor_div, normalise_address
from offerlog.plans.live_sync import ChainHead
from offerlog.plans.report import ReportResult, daily_report_export
from offerlog.sinks.snapshots import Snapshots
from offerlog.sinks.store import RequestStore, SummaryVersions, append_new_requests
from offerlog.sources.fetch import DELAY, FETCH_SCHEMA, RETRIES, Client, fetch_records, records_of


def first_full_index(store: RequestStore, chain: ChainHead, client_factory: Callable[[], Client], progress: str, versions: SummaryVersions,
                     report_dir: str, as_of: int, ranges: int = 20, ingested_at: int | None = None, retries: int = RETRIES,
                     delay: float = DELAY) -> tuple[DataFrame, ReportResult]:
    """Store every record of the log, write the first node summary and report, and log the ranges.

    ``progress`` is the folder of this index's lasting progress.  It keeps the log
    length seen at the start, so that ranges stay the same after a stop, and
    all fetch results; indexes without a record stay there with their outcome
    for a later repair.  Running again after the end calls nothing and adds nothing.

    The log has one row per range: ``range_no``, ``first_index``,
    ``last_index``, records ``stored``, indexes ``failed``, and ``nodes_after``,
    the distinct addresses in the store after the range.
    """
    spark = store.spark
    plan = Snapshots(spark, progress, "plan")
    if not plan.has(1):
        stamp = int(time.time()) if ingested_at is None else ingested_at
        plan.write(spark.createDataFrame([(int(chain.request_count(None)), ranges, stamp)], "length bigint, ranges bigint, stamp bigint"), 1)
    length, ranges, stamp = spark.read.parquet(plan.committed()[0][1]).first()
    size = max(1, -(-length // ranges))
    results = Snapshots(spark, progress, "range")
    for number, start in enumerate(range(0, length, size), 1):
        if store.has_part(f"range-{number}"):
            continue
        ids = spark.range(start, min(start + size, length), numPartitions=spark.sparkContext.defaultParallelism).withColumnRenamed("id", "dpRequestId")
        fetched = spark.read.schema(FETCH_SCHEMA).parquet(results.write(fetch_records(ids, client_factory, retries, delay, dealt=True), number))
        append_new_requests(store, records_of(fetched).withColumn("local_created_at", F.lit(stamp).cast("bigint")), f"range-{number}")
    report = daily_report_export(store.read(), versions.latest(), versions, report_dir, as_of)
    return _range_log(store.read(), results.all(FETCH_SCHEMA), length, size), report


def _range_log(stored: DataFrame, fetched: DataFrame | None, length: int, size: int) -> DataFrame:
    number = (floor_div(F.col("dpRequestId"), size) + 1).alias("range_no")
    rows = stored.sparkSession.range(1, -(-length // size) + 1).withColumnRenamed("id", "range_no")
    if fetched is None:
        fetched = stored.sparkSession.createDataFrame([], FETCH_SCHEMA)
    calls = fetched.groupBy(number).agg(F.count_if(F.col("outcome") != "ok").alias("failed"))
    records = stored.groupBy(number).agg(F.count(F.lit(1)).alias("stored"))
    firsts = stored.groupBy(normalise_address("dproc").alias("node")).agg(F.min("dpRequestId").alias("dpRequestId"))
    new = firsts.groupBy(number).agg(F.count(F.lit(1)).alias("new_nodes"))
    joined = rows.join(calls, "range_no", "left").join(records, "range_no", "left").join(new, "range_no", "left").na.fill(0)
    return joined.select(
        F.col("range_no").cast("int"), ((F.col("range_no") - 1) * size).alias("first_index"),
        (F.least(F.col("range_no") * size, F.lit(length)) - 1).alias("last_index"), "stored", "failed",
        F.sum("new_nodes").over(Window.orderBy("range_no")).alias("nodes_after"))  # one row per range
