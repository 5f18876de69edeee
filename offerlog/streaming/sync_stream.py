"""The incremental sync as a Structured Streaming query.

Fetched records arrive as files; each micro-batch is appended to the
request store by ``store_new_requests`` under the part name
``epoch-<stream>-<id>``, where the stream's own id comes from its
checkpoint and survives restarts; another stream may write to the same store.  The stream's checkpoint records which files each epoch
read; the part name makes the write idempotent.  If the query stops after
writing an epoch's rows but before committing the epoch, the restarted
query replays that epoch, finds its part already committed, and adds
nothing, so no index is stored twice or lost.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerlog.schema import FETCHED_SCHEMA
from offerlog.sinks import files
from offerlog.sinks.store import RequestStore, store_new_requests
from offerlog.streaming.sources import read_stream


def epoch_part(spark: SparkSession, checkpoint: str, epoch_id: int) -> str:
    stream = json.loads(files.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]
    return f"epoch-{stream}-{epoch_id:012d}"


def incremental_sync_stream(spark: SparkSession, store: RequestStore, source: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            after_append: Callable[[int], None] | None = None) -> DataFrame:
    """Process every available fetched-record file into the store, then stop.

    ``after_append(epoch_id)`` runs after an epoch's rows are committed to
    the store and before the epoch is recorded in the checkpoint; it can
    stop the query there.  Returns the store as it stands afterwards.
    """
    stream = read_stream(spark, source, FETCHED_SCHEMA, max_files_per_trigger)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            store_new_requests(store, batch, epoch_part(spark, checkpoint, epoch_id))
        finally:
            batch.unpersist()
        if after_append is not None:
            after_append(epoch_id)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read()


class StopAfter(Exception):
    """Raised inside a micro-batch to stop a stream at a chosen epoch."""


def stop_after(epochs: int) -> Callable[[int], None]:
    """An ``after_append`` hook that stops the stream once ``epochs`` epochs are written."""

    def hook(epoch_id: int) -> None:
        if epoch_id + 1 >= epochs:
            raise StopAfter(f"stopped after epoch {epoch_id}")

    return hook


def sync_with_restart(spark: SparkSession, store: RequestStore, source: str, checkpoint: str, stop_epochs: int,
                      max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the streaming sync, stop it after ``stop_epochs`` epochs, restart it to the end.

    The stop happens after the epoch's rows are stored but before the epoch
    is committed, the hardest place to stop.  The restart resumes from the
    same checkpoint: it repeats that epoch, then takes all files that have
    piled up as one micro-batch, so catching up doesn't take a step for
    every few files.  ``max_files_per_trigger`` holds until the stop.
    """
    try:
        incremental_sync_stream(spark, store, source, checkpoint, max_files_per_trigger, stop_after(stop_epochs))
    except Exception as exc:  # the stream surfaces the stop as a query failure
        if "stopped after epoch" not in str(exc):
            raise
    return incremental_sync_stream(spark, store, source, checkpoint)
