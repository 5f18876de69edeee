"""Correcting stored records from later deliveries.

A sync never changes a stored record, so a record keeps the status of its
first delivery and whatever that delivery lacked.  This job is the opt-in
way to bring such records up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlog.functions import normalise_address
from offerlog.schema import REQUEST_COLS, REQUEST_SCHEMA
from offerlog.sinks.store import RequestStore


CORRECTED = "_corrected"


def with_corrections(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every stored record, brought up to date by later deliveries; ``CORRECTED`` tells whether a value changed.

    ``status`` takes the latest delivered value.  An absent ``dproc`` (blank)
    or ``createdAt`` (0) takes the latest one delivered.  Deliveries that are
    no newer than the stored record don't count, and all else stays.
    """
    address = normalise_address("dproc")
    values = {"status": F.col("status").cast("bigint"), "dproc": F.when(address != "", address), "createdAt": F.nullif("createdAt", F.lit(0))}
    latest = deliveries.groupBy("dpRequestId").agg(
        *[F.max(F.when(value.isNotNull(), F.struct("local_created_at", "batch_id", value.alias("value")))).alias(f"new_{c}") for c, value in values.items()])
    absent = {"status": F.lit(True), "dproc": F.trim("dproc") == "", "createdAt": F.col("createdAt") == 0}
    better = {c: F.when(absent[c] & (F.col(f"new_{c}.local_created_at") > F.col("local_created_at")), F.col(f"new_{c}.value")) for c in values}
    changed = [F.coalesce(better[c] != F.col(c), F.lit(False)) for c in values]
    return stored.join(latest, "dpRequestId", "left").select(
        *[F.coalesce(better[c], F.col(c)).alias(c) if c in better else F.col(c) for c in REQUEST_COLS], (changed[0] | changed[1] | changed[2]).alias(CORRECTED))


def refresh_stored_records(store: RequestStore, deliveries: DataFrame, corrected: RequestStore) -> DataFrame:
    """Write the whole store with its corrections as the new store ``corrected``; return the records that changed.

    The old store is never touched, and the new one has no rows until it has
    all of them, so a stop midway leaves a complete store.  Later syncs go on
    with the new one.  Correcting that one from the same deliveries
    changes nothing.  The store is read and shuffled once: its new files
    also tell which records changed.
    """
    path = corrected.append(with_corrections(store.read(), deliveries), "corrected", extra=[CORRECTED])
    schema = T.StructType([*REQUEST_SCHEMA.fields, T.StructField(CORRECTED, T.BooleanType())])
    return store.spark.read.schema(schema).parquet(path).filter(CORRECTED).drop(CORRECTED)
