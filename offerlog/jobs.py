"""Ready-to-run jobs over a table folder.

Each job takes a session and the folder holding the tables
(``<root>/dp_requests.parquet`` and so on), reads what it needs with the
declared schemas and returns the result as a DataFrame.  Jobs that write
(stores, summary versions, reports, exports, stream checkpoints) write
under a fresh folder in the session's shared work area and return what
they read back.  Parameters keep the defaults a daily run uses.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from offerlog.functions import epoch_to_iso as _epoch_to_iso
from offerlog.operators import activity, chain, coverage, daily_states, holes, nodes, offers, quality, sequence, shaping, trends
from offerlog.plans import consecutive, corrections, daily_metrics
from offerlog.plans import report as report_plans
from offerlog.plans import sync
from offerlog.session import ensure_checkpoint_dir, work_dir
from offerlog.sinks import report as report_files
from offerlog.sinks.partitions import overwrite_partitions, read_partitions
from offerlog.sinks import store as store_ops
from offerlog.sinks.store import RequestStore, SummaryVersions
from offerlog.sources import calls as call_log
from offerlog.sources import jdbc
from offerlog.sources.tables import read_table, table_path
from offerlog.sources.tables import scan_requests as _scan_requests
from offerlog.streaming import rollups, sync_stream

# The report date used when no clock is given: 2025-03-08 00:00 UTC, which
# reports 2025-03-07.
AS_OF = 1741435200
# Ingest time stamped on fetched records that lack one.
INGESTED_AT = 1741996800


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dp_requests")


def request_count(spark: SparkSession, root: str) -> DataFrame:
    return sequence.request_count(_requests(spark, root))


def missing_request_count(spark: SparkSession, root: str) -> DataFrame:
    return sequence.missing_request_count(_requests(spark, root))


def high_watermark(spark: SparkSession, root: str) -> DataFrame:
    return sequence.high_watermark(_requests(spark, root))


def low_watermark(spark: SparkSession, root: str) -> DataFrame:
    return sequence.low_watermark(_requests(spark, root))


def node_summary(spark: SparkSession, root: str, pick: str = "latest") -> DataFrame:
    return nodes.node_summary(_requests(spark, root), pick)


def active_addresses(spark: SparkSession, root: str, as_of: int = AS_OF, closed: str = "neither") -> DataFrame:
    return nodes.active_addresses(_requests(spark, root), as_of, closed)


def active_nodes(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    return nodes.active_nodes(_requests(spark, root), as_of)


def requests_in_window(spark: SparkSession, root: str, as_of: int = AS_OF, closed: str = "neither") -> DataFrame:
    return nodes.requests_in_window(_requests(spark, root), as_of, closed)


def total_node_count(spark: SparkSession, root: str) -> DataFrame:
    return nodes.total_node_count(_requests(spark, root), read_table(spark, root, "dp_unique_requests"))


def active_node_count(spark: SparkSession, root: str, as_of: int = AS_OF, closed: str = "neither") -> DataFrame:
    return nodes.active_node_count(
        _requests(spark, root), read_table(spark, root, "dp_unique_requests"), as_of, closed
    )


def nodes_by_recency(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return nodes.nodes_by_recency(_requests(spark, root), n)


def top_nodes_by_requests(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return nodes.top_nodes_by_requests(_requests(spark, root), n)


def dormant_nodes(spark: SparkSession, root: str, as_of: int = AS_OF, days: int = 7) -> DataFrame:
    return nodes.dormant_nodes(_requests(spark, root), read_table(spark, root, "dp_unique_requests"), as_of, days)


def summary_staleness(spark: SparkSession, root: str) -> DataFrame:
    return nodes.summary_staleness(_requests(spark, root), read_table(spark, root, "dp_unique_requests"))


def address_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return nodes.address_case_conflicts(_requests(spark, root))


def node_offer_changes(spark: SparkSession, root: str) -> DataFrame:
    return nodes.node_offer_changes(_requests(spark, root))


def report_projection(spark: SparkSession, root: str, tz: str = "UTC", updated_from: str = "updated_at") -> DataFrame:
    return nodes.report_projection(read_table(spark, root, "dp_unique_requests"), tz, updated_from)


def legacy_report_layout(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    return nodes.daily_report(_requests(spark, root), as_of, updated_from="local_created_at")


def epoch_to_iso(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return _requests(spark, root).select("id", _epoch_to_iso("createdAt", tz).alias("created_iso"))


def scan_requests(spark: SparkSession, root: str) -> DataFrame:
    return _scan_requests(spark, table_path(root, "dp_requests"))


def missing_id_runs(spark: SparkSession, root: str) -> DataFrame:
    return sequence.missing_id_runs(_requests(spark, root))


def missing_request_ids(spark: SparkSession, root: str, lo: int | None = None,
                        source_count: int | None = None) -> DataFrame:
    return sequence.missing_request_ids(_requests(spark, root), lo, source_count)


def missing_ids_page(spark: SparkSession, root: str, cursor: int | None = None, per_page: int = 30) -> DataFrame:
    return sequence.missing_ids_page(_requests(spark, root), cursor, per_page)


def request_id_range(spark: SparkSession, root: str) -> DataFrame:
    return sequence.request_id_range(_requests(spark, root), read_table(spark, root, "block_counts"))


def lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    return sequence.lookup_requests(_requests(spark, root), read_table(spark, root, "fetched_records"))


def count_as_of_block(spark: SparkSession, root: str) -> DataFrame:
    return chain.count_as_of_block(read_table(spark, root, "sync_runs"), read_table(spark, root, "block_counts"))


def lookback_block(spark: SparkSession, root: str, block_seconds: float = 6.5) -> DataFrame:
    return chain.lookback_block(
        read_table(spark, root, "sync_runs"), read_table(spark, root, "block_counts"), block_seconds
    )


def resume_point(spark: SparkSession, root: str) -> DataFrame:
    return chain.resume_point(
        read_table(spark, root, "sync_runs"), read_table(spark, root, "block_counts"), _requests(spark, root)
    )


def sync_progress(spark: SparkSession, root: str) -> DataFrame:
    return chain.sync_progress(
        read_table(spark, root, "sync_runs"), read_table(spark, root, "block_counts"), _requests(spark, root)
    )


def previous_utc_day(spark: SparkSession, root: str) -> DataFrame:
    return chain.previous_utc_day(read_table(spark, root, "sync_runs"))


def block_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return chain.block_count_anomalies(read_table(spark, root, "block_counts"))


def block_time_fit(spark: SparkSession, root: str) -> DataFrame:
    return chain.block_time_fit(read_table(spark, root, "block_counts"))


def shape_requests(spark: SparkSession, root: str) -> DataFrame:
    return shaping.shape_requests(read_table(spark, root, "fetched_records"))


def apply_defaults(spark: SparkSession, root: str, ingested_at: int = INGESTED_AT) -> DataFrame:
    return shaping.apply_defaults(read_table(spark, root, "fetched_records"), ingested_at)


def clamp_to_storage_ranges(spark: SparkSession, root: str) -> DataFrame:
    return shaping.clamp_to_storage_ranges(read_table(spark, root, "fetched_records"))


def decode_call_results(spark: SparkSession, root: str) -> DataFrame:
    return call_log.decode_call_results(read_table(spark, root, "rpc_calls"))


def call_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return quality.call_outcomes(read_table(spark, root, "rpc_calls"))


def fetch_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Indexes this run's calls did not fetch, with the last attempt's outcome and error."""
    return quality.fetch_failure_report(read_table(spark, root, "rpc_calls"))


def store_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Broken store rules, written to a quarantine table and read back from it."""
    folder = work_dir(spark, "broken-rules")
    quality.store_integrity_check(_requests(spark, root)).write.parquet(folder)
    return spark.read.parquet(folder)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_delivery_report(read_table(spark, root, "fetched_records"))


def frozen_status_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.frozen_status_drift(_requests(spark, root), read_table(spark, root, "fetched_records"))


def daily_active_nodes(spark: SparkSession, root: str, closed: str = "neither") -> DataFrame:
    return activity.daily_active_nodes(_requests(spark, root), closed)


def approx_daily_active_nodes(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_daily_active_nodes(_requests(spark, root))


def approx_total_nodes(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_total_nodes(_requests(spark, root))


def active_nodes_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    return activity.active_nodes_rolling_7d(_requests(spark, root))


def node_activity_sessions(spark: SparkSession, root: str, gap: int = 21600) -> DataFrame:
    return activity.node_activity_sessions(_requests(spark, root), gap)


def daily_capacity_offered(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_capacity_offered(_requests(spark, root))


def daily_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_request_counts(_requests(spark, root))


def new_nodes_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_nodes_per_day(_requests(spark, root))


def node_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    return activity.node_retention_weekly(_requests(spark, root))


def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.late_arrivals_by_day(_requests(spark, root))


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.ingest_lag_quantiles(_requests(spark, root))


def offer_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.offer_value_quantiles(_requests(spark, root))


def daily_node_turnover(spark: SparkSession, root: str) -> DataFrame:
    return trends.daily_node_turnover(_requests(spark, root))


def node_availability(spark: SparkSession, root: str, as_of: int = AS_OF, days: int = 30) -> DataFrame:
    return trends.node_availability(_requests(spark, root), as_of, days)


def node_price_bands_daily(spark: SparkSession, root: str) -> DataFrame:
    return trends.node_price_bands_daily(_requests(spark, root))


def nodes_online_daily(spark: SparkSession, root: str, gap: int = 21600) -> DataFrame:
    """How many nodes were online at once on each day, at the peak and on average."""
    return trends.nodes_online_daily(_requests(spark, root), gap)


def unbeaten_offers(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """The active nodes whose offer no other active node beats on size and price."""
    ensure_checkpoint_dir(spark)
    return offers.unbeaten_offers(_requests(spark, root), as_of)


def report_completeness(spark: SparkSession, root: str) -> DataFrame:
    return trends.report_completeness(_requests(spark, root), read_table(spark, root, "sync_runs"))


def hole_age_report(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """How many sync runs found each missing index missing, and for how long."""
    return holes.hole_age_report(_requests(spark, root), read_table(spark, root, "sync_runs"), as_of)


# Jobs that write.  Each writes under a fresh folder of the shared work area.

# Report date of a full sync run: 2025-03-15 02:00 UTC, which reports 2025-03-14.
SYNC_AS_OF = 1742004000


def _store(spark: SparkSession, root: str, name: str) -> RequestStore:
    """A request store whose base is the stored table and whose appends go to a new folder."""
    return RequestStore(spark, work_dir(spark, name), base=[table_path(root, "dp_requests")])


def append_new_requests(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "append")
    return store_ops.append_new_requests(store, read_table(spark, root, "fetched_records"))


def incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "sync")
    return sync.incremental_sync(store, read_table(spark, root, "fetched_records"))


def cold_start_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many active nodes a first report would cover, run by run, at several lookback settings."""
    return coverage.cold_start_coverage(incremental_sync(spark, root), read_table(spark, root, "sync_runs"), read_table(spark, root, "block_counts"))


def refresh_stored_records(spark: SparkSession, root: str) -> DataFrame:
    """The stored records that later deliveries correct, after writing the corrected store."""
    corrected = RequestStore(spark, work_dir(spark, "corrected-store"))
    return corrections.refresh_stored_records(_store(spark, root, "store"), read_table(spark, root, "fetched_records"), corrected)


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    store = _store(spark, root, "backfill")
    result = sync.backfill_gaps(
        store, read_table(spark, root, "fetched_records"), read_table(spark, root, "rpc_calls")
    )
    return result.holes


def gap_repair_paged(spark: SparkSession, root: str, per_page: int = 30) -> DataFrame:
    ensure_checkpoint_dir(spark)
    store = _store(spark, root, "paged-repair")
    return sync.gap_repair_paged(
        store, read_table(spark, root, "fetched_records"), read_table(spark, root, "rpc_calls"), per_page
    )


def batch_progress_log(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    store = _store(spark, root, "batches")
    return sync.batch_progress_log(store, read_table(spark, root, "fetched_records"))


def decode_and_ingest_calls(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "ingest-calls")
    quarantine = work_dir(spark, "quarantine")
    return sync.decode_and_ingest_calls(store, read_table(spark, root, "rpc_calls"), quarantine).added


def upsert_node_summary(spark: SparkSession, root: str) -> DataFrame:
    versions = SummaryVersions(spark, work_dir(spark, "summary"))
    new = nodes.node_summary(_requests(spark, root))
    versions.write(store_ops.upsert_node_summary(new, read_table(spark, root, "dp_unique_requests")))
    return versions.latest()


def write_report_tsv(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    folder = work_dir(spark, "report")
    path = report_files.write_report_tsv(nodes.daily_report(_requests(spark, root), as_of), folder, as_of)
    return report_files.read_report_tsv(spark, path)


def export_store_by_day(spark: SparkSession, root: str) -> DataFrame:
    return report_files.export_store_by_day(_requests(spark, root), work_dir(spark, "by-day"))


def daily_report_export(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    result = report_plans.daily_report_export(
        _requests(spark, root),
        read_table(spark, root, "dp_unique_requests"),
        SummaryVersions(spark, work_dir(spark, "summary")),
        work_dir(spark, "report"),
        as_of,
    )
    return result.report


def sync_and_report(spark: SparkSession, root: str, as_of: int = SYNC_AS_OF) -> DataFrame:
    return daily_run(spark, root, work_dir(spark, "full-run"), as_of).report


def daily_run(spark: SparkSession, root: str, folder: str, as_of: int) -> report_plans.SyncReportResult:
    """Sync the tables under ``root`` into the lasting state in ``folder`` and report.

    ``folder`` keeps the appended requests, summary versions, reports and
    quarantined calls from one run to the next; running the same input
    again succeeds and adds no rows.  The result holds the report and the total and
    active node counts.
    """
    folder = folder.rstrip("/")
    versions = SummaryVersions(spark, f"{folder}/summary")
    earlier = versions.latest()
    return report_plans.sync_and_report(
        RequestStore(spark, f"{folder}/store", base=[table_path(root, "dp_requests")]),
        read_table(spark, root, "fetched_records"),
        read_table(spark, root, "rpc_calls"),
        read_table(spark, root, "dp_unique_requests") if earlier is None else earlier,
        versions,
        f"{folder}/report",
        f"{folder}/quarantine",
        as_of,
    )


def refresh_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The daily activity table after a sync; only days that it changed are rewritten."""
    store = _store(spark, root, "metrics-store")
    return daily_metrics.refresh_daily_metrics(store, read_table(spark, root, "fetched_records"), work_dir(spark, "daily-metrics"))


def consecutive_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """One daily run after another on the same store and summary, a row for each."""
    return consecutive.consecutive_daily_runs(
        _store(spark, root, "daily-store"), read_table(spark, root, "fetched_records"), SummaryVersions(spark, work_dir(spark, "summary")),
        read_table(spark, root, "dp_unique_requests"), work_dir(spark, "reports"))


def summary_changes(spark: SparkSession, root: str) -> DataFrame:
    """The summary rows that a sync adds or changes."""
    return consecutive.summary_changes(
        _store(spark, root, "changes-store"), read_table(spark, root, "fetched_records"), SummaryVersions(spark, work_dir(spark, "summary")),
        read_table(spark, root, "dp_unique_requests"), work_dir(spark, "summary-changes"))


def active_nodes_any_window(spark: SparkSession, root: str, windows: tuple[int, ...] = (1, 7, 30, 90)) -> DataFrame:
    """About how many nodes were active in the days up to each day, from one stored state a day."""
    folder = work_dir(spark, "daily-states")
    overwrite_partitions(daily_states.daily_states(_requests(spark, root)), folder, "day")
    return daily_states.active_nodes_in_windows(read_partitions(spark, folder, daily_states.STATES), windows)


def daily_reports_backfill(spark: SparkSession, root: str) -> DataFrame:
    return report_plans.daily_reports_backfill(_requests(spark, root), work_dir(spark, "daily-reports"))


def jdbc_roundtrip(spark: SparkSession, root: str, url: str | None = None, table: str = "dp_requests",
                   num_partitions: int = 8) -> DataFrame:
    """Round trip through a relational database.

    Without a ``url`` an embedded in-memory Derby database is used, which
    lives inside this application's JVM and is visible only to it.
    """
    if url is None:
        url = f"jdbc:derby:memory:offerlog_{uuid.uuid4().hex[:12]};create=true"
    return jdbc.jdbc_roundtrip(_requests(spark, root), url, table, num_partitions=num_partitions)


def incremental_sync_stream(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "stream-store")
    return sync_stream.incremental_sync_stream(
        spark, store, table_path(root, "fetched_records"), work_dir(spark, "stream-checkpoint")
    )


def running_node_state(spark: SparkSession, root: str) -> DataFrame:
    return rollups.running_node_state(
        spark, table_path(root, "dp_requests"), work_dir(spark, "state-checkpoint"), work_dir(spark, "node-state")
    )


def daily_active_nodes_stream(spark: SparkSession, root: str, lateness_days: int = 45) -> DataFrame:
    return rollups.daily_active_nodes_stream(
        spark, table_path(root, "dp_requests"), work_dir(spark, "daily-checkpoint"), work_dir(spark, "daily"),
        lateness_days,
    )


def hourly_request_counts_stream(spark: SparkSession, root: str, lateness_days: int = 45) -> DataFrame:
    return rollups.hourly_request_counts_stream(
        spark, table_path(root, "fetched_records"), work_dir(spark, "hourly-checkpoint"), work_dir(spark, "hourly"),
        lateness_days,
    )


def node_sessions_stream(spark: SparkSession, root: str, gap: int = 21600, lateness: int = 1814400) -> DataFrame:
    return rollups.node_sessions_stream(
        spark, table_path(root, "dp_requests"), work_dir(spark, "sessions-checkpoint"), work_dir(spark, "sessions"), gap, lateness
    )
