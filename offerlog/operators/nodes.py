"""Per-node rollups and the active-node report.

A node is a wallet address, compared trimmed and lower-cased.  Every rollup
here is one hash aggregation keyed by the address: Spark combines partial
aggregates on the map side, so a node that makes a large share of all
requests only makes its partial aggregate bigger, never one task's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlog.functions import epoch_to_iso, floor_div, in_window, normalise_address, previous_day_bounds
from offerlog.schema import OFFER_COLS, REPORT_COLS, REPRESENTATIVE_COLS, SUMMARY_COLS


def node_summary(requests: DataFrame, pick: str = "latest") -> DataFrame:
    """One row per node over all of ``requests``.

    ``id``, ``dpRequestId`` and ``status`` are independent maxima,
    ``updated_at`` is the largest ``createdAt`` and ``nodes_count`` the
    number of requests.  The offer columns, ``createdAt`` and
    ``local_created_at`` come from one representative request: the one with
    the largest ``dpRequestId`` (``pick='latest'``) or the smallest
    (``pick='earliest'``).  One ``max_by``/``min_by`` per column keeps the
    aggregation buffer fixed-width, so Spark plans a hash aggregate.
    """
    if pick not in ("latest", "earliest"):
        raise ValueError(f"pick must be 'latest' or 'earliest', not {pick!r}")
    chooser = F.max_by if pick == "latest" else F.min_by
    key = F.col("dpRequestId")
    return (
        requests.withColumn("dproc", normalise_address("dproc"))
        .groupBy("dproc")
        .agg(
            F.max("id").alias("id"),
            F.max("dpRequestId").alias("dpRequestId"),
            F.max("status").alias("status"),
            F.max("createdAt").alias("updated_at"),
            F.count(F.lit(1)).alias("nodes_count"),
            *[chooser(c, key).alias(c) for c in REPRESENTATIVE_COLS],
        )
        .select(*SUMMARY_COLS)
    )


def requests_in_window(requests: DataFrame, as_of: int, closed: str = "neither") -> DataFrame:
    """Requests made during the UTC day before ``as_of``.

    The bounds are literals, so both reach the Parquet scan as pushed filters.
    """
    start, end = previous_day_bounds(as_of)
    return requests.filter(in_window("createdAt", start, end, closed))


def active_addresses(requests: DataFrame, as_of: int, closed: str = "neither") -> DataFrame:
    """Distinct normalised addresses with a request in the previous UTC day."""
    return (
        requests_in_window(requests, as_of, closed)
        .select(normalise_address("dproc").alias("dproc"))
        .distinct()
    )


def active_nodes(requests: DataFrame, as_of: int, closed: str = "neither", pick: str = "latest") -> DataFrame:
    """All-time summary rows of the nodes active in the previous UTC day.

    The summary is aggregated first (partial aggregation shrinks it before
    the shuffle) and then semi-joined with the day's distinct addresses.
    The summary side is already partitioned by address, so only the small
    side moves, or adaptive execution broadcasts it.
    """
    summary = node_summary(requests, pick)
    return summary.join(active_addresses(requests, as_of, closed), "dproc", "left_semi").select(*SUMMARY_COLS)


def _known_addresses(requests: DataFrame, summary: DataFrame | None) -> DataFrame:
    rows = requests.select(normalise_address("dproc").alias("dproc"))
    if summary is not None:
        rows = rows.unionByName(summary.select(normalise_address("dproc").alias("dproc")))
    return rows.filter(F.col("dproc").isNotNull())


def total_node_count(requests: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Exact number of distinct normalised addresses, all time, in one row."""
    return _known_addresses(requests, summary).agg(F.countDistinct("dproc").alias("total_nodes"))


def active_node_count(requests: DataFrame, summary: DataFrame | None, as_of: int,
                      closed: str = "neither") -> DataFrame:
    """Total and active node counts in one row, from a single address rollup."""
    start, end = previous_day_bounds(as_of)
    rows = requests.select(
        normalise_address("dproc").alias("dproc"),
        in_window("createdAt", start, end, closed).alias("active"),
    )
    if summary is not None:
        rows = rows.unionByName(
            summary.select(normalise_address("dproc").alias("dproc"), F.lit(False).alias("active"))
        )
    per_node = rows.filter(F.col("dproc").isNotNull()).groupBy("dproc").agg(F.max("active").alias("active"))
    return per_node.agg(
        F.count(F.lit(1)).alias("total_nodes"),
        F.count_if(F.col("active")).alias("active_nodes"),
    )


def _ranked_top(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """First ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own top ``n`` and only those reach the final merge.  The rank window then
    runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def nodes_by_recency(requests: DataFrame, n: int = 20) -> DataFrame:
    """Nodes ordered by the time of their latest request, newest first."""
    summary = node_summary(requests, "latest")
    order = [F.col("createdAt").desc(), F.col("dproc").asc()]
    return _ranked_top(summary, order, n, ["dproc", "createdAt", "updated_at", "nodes_count"])


def top_nodes_by_requests(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` nodes with the most requests and their share of all requests."""
    total = requests.count()
    per_node = requests.groupBy(normalise_address("dproc").alias("dproc")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    order = [F.col("requests").desc(), F.col("dproc").asc()]
    top = _ranked_top(per_node, order, n, ["dproc", "requests"])
    share = F.col("requests") / F.lit(total) if total else F.lit(None).cast("double")
    return top.withColumn("share", share.cast("double"))


def dormant_nodes(requests: DataFrame, summary: DataFrame | None, as_of: int, days: int = 7) -> DataFrame:
    """Known nodes with no request during the ``days`` before ``as_of``.

    ``last_seen`` is the node's latest ``createdAt`` in the store, or its
    ``updated_at`` in the older summary when the store has no request of it.
    """
    stored = requests.groupBy(normalise_address("dproc").alias("dproc")).agg(
        F.max("createdAt").alias("stored_seen")
    )
    seen = stored
    if summary is not None:
        old = summary.groupBy(normalise_address("dproc").alias("dproc")).agg(
            F.max("updated_at").alias("old_seen")
        )
        seen = stored.join(old, "dproc", "full")
    else:
        seen = seen.withColumn("old_seen", F.lit(None).cast("bigint"))
    last_seen = F.coalesce(F.col("stored_seen"), F.col("old_seen"))
    cutoff = as_of - days * 86400
    return (
        seen.filter(F.col("dproc").isNotNull())
        .select("dproc", last_seen.alias("last_seen"))
        .filter(F.col("last_seen") < F.lit(cutoff))
        .withColumn("idle_days", floor_div(F.lit(as_of) - F.col("last_seen"), 86400))
    )


def summary_staleness(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Compare a stored node summary with one recomputed from the store.

    ``state`` is ``new`` (only in the store), ``retired`` (only in the old
    summary), ``stale`` (counts, last time or latest index differ) or
    ``current``.
    """
    new = requests.groupBy(normalise_address("dproc").alias("dproc")).agg(
        F.count(F.lit(1)).alias("new_count"),
        F.max("createdAt").alias("new_updated"),
        F.max("dpRequestId").alias("new_max"),
    )
    old = summary.groupBy(normalise_address("dproc").alias("dproc")).agg(
        F.max("nodes_count").alias("old_count"),
        F.max("updated_at").alias("old_updated"),
        F.max("dpRequestId").alias("old_max"),
        F.lit(True).alias("in_old"),
    )
    both = new.withColumn("in_new", F.lit(True)).join(old, "dproc", "full")
    differs = (
        ~F.col("new_count").eqNullSafe(F.col("old_count"))
        | ~F.col("new_updated").eqNullSafe(F.col("old_updated"))
        | ~F.col("new_max").eqNullSafe(F.col("old_max"))
    )
    state = (
        F.when(F.col("in_old").isNull(), F.lit("new"))
        .when(F.col("in_new").isNull(), F.lit("retired"))
        .when(differs, F.lit("stale"))
        .otherwise(F.lit("current"))
    )
    return both.filter(F.col("dproc").isNotNull()).select(
        "dproc", state.alias("state"), F.col("old_count").cast("bigint"), F.col("new_count").cast("bigint")
    )


def address_case_conflicts(requests: DataFrame) -> DataFrame:
    """Addresses stored under more than one exact spelling."""
    spellings = requests.groupBy(normalise_address("dproc").alias("dproc"), F.col("dproc").alias("raw")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        spellings.groupBy("dproc")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("requests"))
        .filter(F.col("spellings") >= 2)
        .select("dproc", F.col("spellings").cast("bigint"), F.col("requests").cast("bigint"))
    )


def report_projection(summary: DataFrame, tz: str = "UTC", updated_from: str = "updated_at") -> DataFrame:
    """The twelve report columns of summary rows, times as ISO text in ``tz``.

    ``updated_from='local_created_at'`` reproduces the older report, whose
    updated column held the ingest time of the representative request.
    """
    if updated_from not in ("updated_at", "local_created_at"):
        raise ValueError("updated_from must be 'updated_at' or 'local_created_at'")
    return summary.select(
        "id",
        "dpRequestId",
        "dproc",
        *OFFER_COLS,
        "status",
        epoch_to_iso("createdAt", tz).alias("createdAt"),
        epoch_to_iso(updated_from, tz).alias("updated_at"),
    ).select(*REPORT_COLS)


def daily_report(requests: DataFrame, as_of: int, tz: str = "UTC", updated_from: str = "updated_at") -> DataFrame:
    """The active-node report: active summary rows in report layout."""
    return report_projection(active_nodes(requests, as_of), tz, updated_from)


# Width, in log indexes, of the ranges in which a node's requests are
# compared with their predecessor independently.
CHANGE_BUCKET_IDS = 1 << 16


def node_offer_changes(requests: DataFrame, bucket_ids: int = CHANGE_BUCKET_IDS) -> DataFrame:
    """Each request whose offer differs from the node's previous request.

    ``lag`` runs per node within index ranges of ``bucket_ids``, so even a
    node holding a large share of the log is sorted in bounded pieces.  The
    first request of a range finds its predecessor in a per-range table of
    last requests, which holds one row per node and range.
    """
    rows = requests.select(
        normalise_address("dproc").alias("dproc"), "dpRequestId", *OFFER_COLS
    ).withColumn("b", floor_div(F.col("dpRequestId"), bucket_ids))
    w = Window.partitionBy("dproc", "b").orderBy("dpRequestId")
    prev = F.lag(F.struct("dpRequestId", *OFFER_COLS)).over(w)
    with_prev = rows.withColumn("prev", prev)
    last = rows.groupBy("dproc", "b").agg(
        F.max("dpRequestId").alias("dpRequestId"), *[F.max_by(c, "dpRequestId").alias(c) for c in OFFER_COLS]
    )
    carried = last.select(
        "dproc",
        F.lead("b").over(Window.partitionBy("dproc").orderBy("b")).alias("b"),
        F.struct("dpRequestId", *OFFER_COLS).alias("carried"),
    ).filter(F.col("b").isNotNull())
    joined = with_prev.join(carried, ["dproc", "b"], "left").withColumn(
        "prev", F.coalesce(F.col("prev"), F.col("carried"))
    )
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"prev.{c}")), F.lit(c)) for c in OFFER_COLS])
    return (
        joined.filter(F.col("prev").isNotNull())
        .select("dproc", "dpRequestId", F.col("prev.dpRequestId").alias("prev_dpRequestId"), changed.alias("changed"))
        .filter(F.col("changed") != "")
    )
