"""Runs on lasting state: the daily job day after day, and what a sync changes in the node summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlog.functions import DAY, floor_div
from offerlog.operators import nodes
from offerlog.operators.sequence import store_bounds
from offerlog.plans.report import daily_report_export
from offerlog.schema import SUMMARY_COLS
from offerlog.sinks.snapshots import Snapshots
from offerlog.sinks.store import RequestStore, SummaryVersions, append_new_requests, upsert_node_summary

RUNS = "day date, delivered bigint, added bigint, refilled bigint, stored_after bigint, total_nodes bigint, active_nodes bigint"


def consecutive_daily_runs(store: RequestStore, fetched: DataFrame, versions: SummaryVersions, old_summary: DataFrame | None,
                           report_dir: str) -> DataFrame:
    """Run the daily job once for each UTC day on which ``fetched`` has deliveries, and log what each run did.

    A run stores that day's rows for indexes the store lacks, writes the
    next summary version and reports the nodes active on the day.  Each day
    is one part of the store, so a repeated day adds nothing.  The log has
    one row per run: rows ``delivered``, ``added``, those of them ``refilled``
    (below the largest index stored before), ``stored_after``, and
    the total and active node counts.  Only one line per day reaches
    Spark's driver.
    """
    spark = store.spark
    numbered = fetched.withColumn("_day", floor_div(F.col("local_created_at"), DAY))
    log = []
    for day, delivered in sorted(map(tuple, numbered.groupBy("_day").count().collect())):
        before = store_bounds(store.read())
        added = append_new_requests(store, numbered.filter(F.col("_day") == day).drop("_day"), f"day-{day}")
        highest = -1 if before.empty else before.max_index
        new, refilled = added.agg(F.count(F.lit(1)), F.count_if(F.col("dpRequestId") < highest)).first()
        earlier = versions.latest()
        report = daily_report_export(store.read(), old_summary if earlier is None else earlier, versions, report_dir, (day + 1) * DAY)
        log.append((day, delivered, new, refilled, before.rows + new, report.total_nodes, report.active_nodes))
    rows = spark.createDataFrame(log, RUNS.replace("day date", "day bigint"))
    return rows.withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def summary_changes(store: RequestStore, batch: DataFrame, versions: SummaryVersions, old_summary: DataFrame | None,
                    folder: str, name: str | None = None) -> DataFrame:
    """Store ``batch``, write the next summary version, and give out what differs from the one before.

    One row per address that the version before lacks (``change`` is
    'added') or has with other values ('changed'), with the new values.
    Putting these rows in place of the old ones gives the new version, and
    nothing is ever deleted.  The changes are kept in ``folder``, one
    snapshot per version, for readers that follow the summary without loading it whole.
    Without a version so far, the first one is made from the store and
    ``old_summary``.
    """
    if versions.latest() is None:
        versions.write(upsert_node_summary(nodes.node_summary(store.read()), old_summary))
    before = versions.latest()
    append_new_requests(store, batch, name)
    versions.write(upsert_node_summary(nodes.node_summary(store.read()), before))
    values = [c for c in SUMMARY_COLS if c != "dproc"]
    old = before.select("dproc", F.struct(*values).alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(~F.col("old").eqNullSafe(F.struct(*values)), "changed")
    changes = versions.latest().join(old, "dproc", "left").select("dproc", change.alias("change"), *values).filter("change is not null")
    written = Snapshots(store.spark, folder, "changes").write(changes)
    return store.spark.read.schema(changes.schema).parquet(written)
