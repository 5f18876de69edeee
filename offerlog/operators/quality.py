"""Data-quality reports over the store, the fetch results and the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlog.schema import OFFER_COLS
from offerlog.sources.calls import payload_problem

ADDRESS_PATTERN = "^0x[0-9a-fA-F]{40}$"


def store_integrity_check(requests: DataFrame) -> DataFrame:
    """One row per stored row and store rule it breaks.

    Rules: ``id_mismatch`` (id is not index + 1), ``duplicate_index``,
    ``empty_address``, ``bad_address`` (not ``0x`` and 40 hex digits),
    ``zero_time``, ``over_range`` (beyond the narrow storage columns) and
    ``ingest_before_event``.  Row rules are checked in the scan; only the
    duplicate rule needs a shuffle, of indexes alone.
    """
    address = F.trim(F.col("dproc"))
    over = [F.col(c) > 255 for c in [*OFFER_COLS, "status"]] + [F.col("createdAt") > 2147483647]
    any_over = over[0]
    for cond in over[1:]:
        any_over = any_over | cond
    rules = [
        ("id_mismatch", ~(F.col("id").eqNullSafe(F.col("dpRequestId") + 1)),
         F.format_string("id %s, dpRequestId %s", F.col("id"), F.col("dpRequestId"))),
        ("empty_address", address == "", F.lit("address is empty")),
        ("bad_address", (address != "") & ~address.rlike(ADDRESS_PATTERN),
         F.concat(F.lit("address "), F.col("dproc"))),
        ("zero_time", F.col("createdAt") == 0, F.lit("createdAt is 0")),
        ("over_range", any_over,
         F.format_string("duration %s, status %s, createdAt %s", F.col("duration"), F.col("status"), F.col("createdAt"))),
        ("ingest_before_event", (F.col("createdAt") > 0) & (F.col("local_created_at") < F.col("createdAt")),
         F.format_string("stored %s before event %s", F.col("local_created_at"), F.col("createdAt"))),
    ]
    broken = F.filter(
        F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(cond, F.lit(False)).alias("hit"), F.when(cond, detail).alias("detail"))
                  for name, cond, detail in rules]),
        lambda r: r["hit"],
    )
    by_row = requests.select("id", F.explode(broken).alias("r")).select("id", "r.rule", "r.detail")
    repeated = requests.groupBy("dpRequestId").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    detail = F.format_string("dpRequestId %s stored %s times", F.col("dpRequestId"), F.col("copies"))
    return by_row.union(requests.select("id", "dpRequestId").join(repeated, "dpRequestId").select("id", F.lit("duplicate_index"), detail))


def duplicate_delivery_report(fetched: DataFrame) -> DataFrame:
    """Log indexes delivered more than once, and whether the copies disagree.

    ``versions`` counts distinct value tuples; a struct of the values is
    never NULL itself, so NULL fields compare equal.
    """
    values = F.struct("dproc", *OFFER_COLS, "status", "createdAt")
    return (
        fetched.groupBy("dpRequestId")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("batch_id").alias("batches"),
            F.countDistinct(values).alias("versions"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def frozen_status_drift(requests: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored records whose status differs from the latest delivery's.

    The latest delivery has the highest ``local_created_at``, then
    ``batch_id``, then status.  The store is not changed.
    """
    w = Window.partitionBy("dpRequestId").orderBy(
        F.col("local_created_at").desc(), F.col("batch_id").desc(), F.col("status").desc()
    )
    deliveries = fetched.groupBy("dpRequestId").agg(F.count(F.lit(1)).alias("deliveries"))
    latest = (
        fetched.filter(F.col("status").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("dpRequestId", F.col("status").alias("latest_status"))
    )
    stored = requests.select("dpRequestId", F.col("status").alias("stored_status"))
    return (
        stored.join(latest, "dpRequestId")
        .filter(F.col("stored_status") != F.col("latest_status"))
        .join(deliveries, "dpRequestId")
        .select("dpRequestId", "stored_status", "latest_status", "deliveries")
    )


def call_outcomes(calls: DataFrame) -> DataFrame:
    """Final outcome and attempt count of this run's calls per log index.

    Exact repeats of a call are reduced first by ``(index, call)``, which is
    a map-side combine; the per-index rollup then sees one row per call.
    """
    per_call = calls.groupBy("dpRequestId", "call_id").agg(
        F.first("outcome").alias("outcome"), F.min("called_at").alias("called_at")
    )
    per_index = per_call.groupBy("dpRequestId").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "aborted").alias("aborted"),
        F.max((F.col("outcome") == "ok").cast("int")).alias("_ok"),
        F.max((F.col("outcome") == "error").cast("int")).alias("_error"),
        F.min("called_at").alias("first_call"),
        F.max("called_at").alias("last_call"),
    )
    outcome = F.when(F.col("_ok") == 1, "ok").when(F.col("_error") == 1, "error").otherwise("failed")
    return per_index.select("dpRequestId", "attempts", "aborted", outcome.alias("outcome"), "first_call", "last_call")

def fetch_failure_report(calls: DataFrame) -> DataFrame:
    """Log indexes that no call of this run fetched, with what the last attempt said.

    An index counts as fetched when one of its calls is ``ok`` with a
    well-formed payload.  Every other index gets the number of distinct
    calls, the outcome and error text of its latest call (latest
    ``called_at``, then highest ``call_id``), where an ``ok`` call can only
    have a malformed payload and reports 'malformed payload', and its first
    and last call times, so the next run knows what to retry.  Exact repeats
    of a call count once; the rollup is one aggregation per index.
    """
    fetched = (F.col("outcome") == "ok") & payload_problem(F.col("payload")).isNull()
    error = F.when(F.col("outcome") == "ok", F.lit("malformed payload")).otherwise(F.col("error_text"))
    per_call = calls.dropDuplicates(["call_id"]).select(
        "dpRequestId", "call_id", "called_at", "outcome", fetched.alias("_fetched"), error.alias("_error")
    )
    per_index = per_call.groupBy("dpRequestId").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("_fetched").cast("int")).alias("_any_fetched"),
        F.max_by(
            F.struct(F.col("outcome").alias("last_outcome"), F.col("_error").alias("last_error")),
            F.struct("called_at", "call_id"),
        ).alias("_last"),
        F.min("called_at").alias("first_call"),
        F.max("called_at").alias("last_call"),
    )
    return per_index.filter(F.col("_any_fetched") == 0).select(
        "dpRequestId", "attempts", "_last.last_outcome", "_last.last_error", "first_call", "last_call"
    )


