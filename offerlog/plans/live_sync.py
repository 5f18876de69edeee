"""Syncing the store straight from the live log through a chain client.

A sync run asks the chain two scalar questions on the driver (the head
block and the log length, at the head and, on a cold start, at the
lookback block), then fetches every index it lacks on the executors:
the forward range from the store's largest index up to the log length,
and every hole between the gap floor and that index.  Fetch results are
staged once, so a recomputation never calls the chain again, and the
good records are appended with one ingest time for the whole run.
Indexes that could not be fetched stay missing and are retried by the
next run, which sees them as holes.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlog.operators.sequence import missing_request_ids, store_bounds
from offerlog.sinks.store import RequestStore, append_new_requests
from offerlog.sources.fetch import DELAY, RETRIES, Client, failures_of, fetch_records, records_of, stage


class ChainHead(Protocol):
    """Driver-side view of the chain: its head and the log length at a block."""

    def head_block(self) -> int: ...

    def request_count(self, block: int | None) -> int:
        """Log length at ``block``, or at the head when ``block`` is None."""
        ...


@dataclass
class LiveSyncResult:
    head: int
    source_count: int
    start_id: int
    gap_floor: int
    fetched: DataFrame
    added: DataFrame

    @property
    def failures(self) -> DataFrame:
        return failures_of(self.fetched)


def lookback_start(head: int, hours: float, block_seconds: float) -> int:
    """The block a cold start reads the log length at, never below 0."""
    return max(0, head - math.floor(hours * 3600 / block_seconds))


def live_chain_sync(store: RequestStore, chain: ChainHead, client_factory: Callable[[], Client],
                    from_zero: bool = False, hours: float = 24, block_seconds: float = 6.5,
                    ingested_at: int | None = None, retries: int = RETRIES, delay: float = DELAY,
                    partitions: int | None = None, name: str | None = None) -> LiveSyncResult:
    """Fetch every new and missing record from the chain and append it.

    The run resumes at the largest stored index (fetched again; the append
    absorbs it).  On an empty store it starts at 0 when ``from_zero``,
    otherwise at the log length seen ``hours`` back.  Holes are refetched
    from the gap floor: 0 when ``from_zero``, else the smallest stored
    index.  ``partitions`` fetch tasks split the indexes evenly, which caps
    the number of open client connections.  ``ingested_at`` (epoch
    seconds, default the run's start) stamps every added row.
    """
    spark = store.spark
    stamp = int(time.time()) if ingested_at is None else int(ingested_at)
    head = int(chain.head_block())
    count = int(chain.request_count(None))
    stored = store.read()
    bounds = store_bounds(stored)
    if not bounds.empty:
        start = int(bounds.max_index)
        floor = 0 if from_zero else int(bounds.min_index)
    elif from_zero:
        start = floor = 0
    else:
        start = floor = int(chain.request_count(lookback_start(head, hours, block_seconds)))
    parts = partitions or spark.sparkContext.defaultParallelism
    forward = spark.range(start, max(start, count), numPartitions=parts).withColumnRenamed("id", "dpRequestId")
    # Holes all lie below the largest stored index, where the forward range begins.
    holes = missing_request_ids(stored, lo=floor, bounds=bounds)
    fetched = stage(fetch_records(forward.unionByName(holes), client_factory, retries, delay, partitions=parts))
    records = records_of(fetched).withColumn("local_created_at", F.lit(stamp).cast("bigint"))
    added = append_new_requests(store, records, name)
    return LiveSyncResult(head, count, start, floor, fetched, added)
