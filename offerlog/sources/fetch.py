"""Fetching log records through a caller-supplied client.

The remote log is read one index at a time.  ``fetch_records`` maps a
DataFrame of indexes to records with ``mapInPandas``: each task builds one
client and fetches its indexes, so the number of partitions caps the
number of concurrent connections.  A dropped connection is retried a fixed
number of times; failures come back as rows rather than vanishing.  The
output should be staged once (``stage``) before it is split or reused, so
that the remote source is not called again when Spark recomputes.

A client is any object with ``fetch(dp_request_id, attempt)`` returning the
nine record fields in record order (address, six offer fields, status,
creation time).  It raises ``ConnectionAborted`` for a dropped connection,
``FatalClientError`` when fetching cannot work at all (which fails the
job), and any other exception for a record that cannot be read.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlog.schema import OFFER_COLS, RECORD_FIELDS

# Retries after the first attempt when a connection drops, and the pause
# between attempts, in seconds.
RETRIES = 30
DELAY = 1.0

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("dpRequestId", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("dproc", T.StringType()),
        *[T.StructField(c, T.IntegerType()) for c in OFFER_COLS],
        T.StructField("status", T.LongType()),
        T.StructField("createdAt", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


class ConnectionAborted(Exception):
    """The connection dropped; the call may be retried."""


class FatalClientError(Exception):
    """Fetching cannot work at all, for example the contract lacks the method."""


class Client(Protocol):
    def fetch(self, dp_request_id: int, attempt: int) -> tuple: ...


def _fetch_one(client: Client, i: int, retries: int, delay: float, first_attempt: int = 1) -> dict:
    attempt = first_attempt
    last = first_attempt + retries
    while True:
        try:
            record = client.fetch(i, attempt)
        except ConnectionAborted as exc:
            if attempt >= last:
                return {"dpRequestId": i, "outcome": "failed", "attempts": attempt - first_attempt + 1,
                        "error": str(exc) or "connection aborted"}
            attempt += 1
            if delay:
                time.sleep(delay)
            continue
        except FatalClientError:
            raise
        except Exception as exc:  # an unreadable record is reported, not fatal
            return {"dpRequestId": i, "outcome": "error", "attempts": attempt - first_attempt + 1,
                    "error": f"{type(exc).__name__}: {exc}"}
        row = dict(zip(RECORD_FIELDS, record))
        row.update({"dpRequestId": i, "outcome": "ok", "attempts": attempt - first_attempt + 1, "error": None})
        return row


def _frame(rows: list[dict]) -> pd.DataFrame:
    # Object columns of Python ints and None convert to nullable Arrow integers exactly.
    names = FETCH_SCHEMA.fieldNames()
    return pd.DataFrame({n: pd.Series([r.get(n) for r in rows], dtype="object") for n in names})


def fetch_records(ids: DataFrame, client_factory: Callable[[], Client], retries: int = RETRIES,
                  delay: float = DELAY, id_col: str = "dpRequestId", first_attempt: int = 1,
                  partitions: int | None = None, dealt: bool = False) -> DataFrame:
    """One row per index of ``ids``: outcome, attempts and the record fields.

    ``outcome`` is ``ok``, ``failed`` (the connection dropped on every one
    of ``retries + 1`` attempts) or ``error`` (the record could not be
    read).  Record fields are NULL unless the outcome is ``ok``.  The ids are
    dealt evenly over ``partitions`` tasks (default: the session's cores),
    each with its own client; that also caps the open connections.  With
    ``dealt``, the partitions of ``ids`` stay as they are, so that a client
    which reads ahead gets runs of neighbouring indexes.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            rows = [_fetch_one(client, int(i), retries, delay, first_attempt) for i in pdf[id_col]]
            if rows:
                yield _frame(rows)

    wanted = ids.select(F.col(id_col).cast("bigint").alias(id_col))
    return (wanted if dealt else _spread(wanted, partitions)).mapInPandas(fetch_partition, FETCH_SCHEMA)


def _spread(ids: DataFrame, partitions: int | None) -> DataFrame:
    return ids.repartition(partitions or ids.sparkSession.sparkContext.defaultParallelism)


def fetch_once(ids: DataFrame, client_factory: Callable[[], Client], partitions: int | None = None) -> DataFrame:
    """Call the client once per index, with no retry; outcome ``aborted`` on a dropped call."""

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            rows = []
            for i, attempt in zip(pdf["dpRequestId"], pdf["attempt"]):
                got = _fetch_one(client, int(i), 0, 0.0, int(attempt))
                if got["outcome"] == "failed":
                    got["outcome"] = "aborted"
                got["attempts"] = int(attempt)
                rows.append(got)
            if rows:
                yield _frame(rows)

    return _spread(ids.select("dpRequestId", "attempt"), partitions).mapInPandas(fetch_partition, FETCH_SCHEMA)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there on.

    Task retries may call the client again for a partition, but nothing
    downstream recomputes the fetch.
    """
    return df.checkpoint(eager=True)


def records_of(fetched: DataFrame) -> DataFrame:
    """The successfully fetched records, in record layout."""
    return fetched.filter(F.col("outcome") == "ok").select("dpRequestId", *RECORD_FIELDS)


def failures_of(fetched: DataFrame) -> DataFrame:
    return fetched.filter(F.col("outcome") != "ok").select("dpRequestId", "outcome", "attempts", "error")


def retry_rounds(ids: DataFrame, client_factory: Callable[[], Client], max_attempts: int = RETRIES + 1,
                 delay: float = DELAY, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fetch in rounds, calling again only the indexes whose last call dropped.

    Round 1 calls every index once.  Each round's results are staged before
    the next round is planned, so every call happens once.  Returns the
    per-round log (round, attempted, succeeded, dropped) and the staged
    results of all rounds.
    """
    spark = ids.sparkSession
    pending = ids.select(F.col("dpRequestId").cast("bigint"), F.lit(1).alias("attempt"))
    log_rows = []
    results = []
    round_no = 1
    while True:
        got = stage(fetch_once(pending, client_factory, partitions))
        counts = got.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("outcome") == "ok").alias("ok"),
            F.count_if(F.col("outcome") == "aborted").alias("dropped"),
        ).first()
        if counts["n"] == 0:
            break
        log_rows.append((round_no, int(counts["n"]), int(counts["ok"]), int(counts["dropped"])))
        results.append(got)
        if round_no >= max_attempts or counts["dropped"] == 0:
            break
        if delay:
            time.sleep(delay)
        pending = got.filter(F.col("outcome") == "aborted").select(
            "dpRequestId", (F.col("attempts") + 1).alias("attempt")
        )
        round_no += 1
    log = spark.createDataFrame(log_rows, "round int, attempted bigint, succeeded bigint, dropped bigint")
    return log, results
