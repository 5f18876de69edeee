"""Shaping fetched records into store rows.

A fetched record becomes a store row in three steps: derive the row id and
normalise the address (``shape_requests``), fill absent fields with the
storage defaults (``apply_defaults``) and, only on request, clamp values
to the ranges of narrow relational columns (``clamp_to_storage_ranges``).
When one log index is delivered several times, ``first_delivery`` picks
the one row that the store keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlog.functions import normalise_address
from offerlog.schema import OFFER_COLS, RECORD_FIELDS, REQUEST_COLS

# Columns that default to 0 when absent; an absent address becomes ''.
ZERO_DEFAULT_COLS = [*OFFER_COLS, "status", "createdAt"]

# Storage ranges of the narrow relational columns: 0..255 for the offer
# fields and the status, a signed 32-bit creation time, an unsigned 32-bit
# ingest time.
STORAGE_RANGES: dict[str, tuple[int, int]] = {
    **{c: (0, 255) for c in OFFER_COLS},
    "status": (0, 255),
    "createdAt": (-2147483648, 2147483647),
    "local_created_at": (0, 4294967295),
}


def shape_requests(records: DataFrame) -> DataFrame:
    """Derive ``id = dpRequestId + 1`` and normalise the address.

    Every other column is copied; nothing is defaulted or clamped here.
    """
    cols = [c for c in records.columns if c not in ("id", "dpRequestId", "dproc")]
    lead = ["batch_id"] if "batch_id" in records.columns else []
    rest = [c for c in cols if c not in lead]
    return records.select(
        *lead,
        (F.col("dpRequestId") + 1).alias("id"),
        "dpRequestId",
        normalise_address("dproc").alias("dproc"),
        *rest,
    )


def apply_defaults(records: DataFrame, ingested_at: int | None = None) -> DataFrame:
    """Absent fields become the storage defaults: ``''`` for the address, else 0.

    A missing ``local_created_at`` is stamped with ``ingested_at``.
    Present values, even out of storage range, are kept.
    """
    out = records.withColumn("dproc", F.coalesce(F.col("dproc"), F.lit("")))
    for c in ZERO_DEFAULT_COLS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(records.schema[c].dataType)))
    if ingested_at is not None and "local_created_at" in records.columns:
        out = out.withColumn("local_created_at", F.coalesce(F.col("local_created_at"), F.lit(ingested_at).cast("bigint")))
    return out


def clamp_to_storage_ranges(records: DataFrame) -> DataFrame:
    """Defaults, then clamp to storage ranges, with a ``was_clamped`` flag.

    Defaults run first because ``least``/``greatest`` skip NULLs.  A
    default alone does not set the flag.
    """
    filled = apply_defaults(records)
    changed: list[Column] = []
    for c, (lo, hi) in STORAGE_RANGES.items():
        dtype = records.schema[c].dataType
        v = F.col(c)
        clamped = F.least(F.greatest(v, F.lit(lo).cast("bigint")), F.lit(hi).cast("bigint"))
        changed.append(F.coalesce(clamped != v.cast("bigint"), F.lit(False)))
        filled = filled.withColumn(f"_clamped_{c}", clamped.cast(dtype))
    flag = changed[0]
    for c in changed[1:]:
        flag = flag | c
    # The flag compares against the unclamped values, so compute it first.
    out = filled.withColumn("was_clamped", flag)
    for c in STORAGE_RANGES:
        out = out.withColumn(c, F.col(f"_clamped_{c}")).drop(f"_clamped_{c}")
    return out


def first_delivery(records: DataFrame, key: str = "dpRequestId", by_batch: bool = False) -> DataFrame:
    """One row per ``key``: the earliest delivery, ties broken by value.

    The lowest ``local_created_at`` wins, then the lowest ``batch_id``, then
    the smallest values column by column in record order with NULLs first.
    With ``by_batch``, the lowest ``batch_id`` comes first.
    The window is partitioned by log index, which is never hot, so each
    partition holds only the few copies of one index.
    """
    order = [F.col("local_created_at").asc_nulls_first()]
    if "batch_id" in records.columns:
        order.insert(0 if by_batch else 1, F.col("batch_id").asc_nulls_first())
    order += [F.col(c).asc_nulls_first() for c in RECORD_FIELDS]
    ranked = records.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def to_store_rows(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Shape and default fetched records into the twelve store columns; the columns ``extra`` are kept too."""
    shaped = shape_requests(records)
    return apply_defaults(shaped).select(*REQUEST_COLS, *extra)
