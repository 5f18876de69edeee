"""Declared schemas of the request log tables.

The request log is a densely numbered sequence of resource offers made by
compute nodes.  Every table has a fixed schema; nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()

# Offer fields of one record, in record order.
OFFER_COLS = [
    "cpuRequest",
    "memoryRequest",
    "storageRequest",
    "bandwidthRequest",
    "duration",
    "minPrice",
]

# The nine fields a remote call returns for one log index, in record order.
RECORD_FIELDS = ["dproc", *OFFER_COLS, "status", "createdAt"]

# Columns of the stored request table.
REQUEST_COLS = ["id", "dpRequestId", *RECORD_FIELDS, "local_created_at"]

# Columns of the node summary: the request columns plus two rollups.
SUMMARY_COLS = [*REQUEST_COLS, "updated_at", "nodes_count"]

# Columns of the daily report, in file order.
REPORT_COLS = ["id", "dpRequestId", "dproc", *OFFER_COLS, "status", "createdAt", "updated_at"]

# Summary columns taken from one representative request of a node.
REPRESENTATIVE_COLS = [*OFFER_COLS, "createdAt", "local_created_at"]


def _type_of(name: str) -> T.DataType:
    if name == "dproc":
        return STR
    if name in OFFER_COLS:
        return INT
    return LONG


def _struct(names: list[str], overrides: dict[str, T.DataType] | None = None) -> T.StructType:
    overrides = overrides or {}
    return T.StructType([T.StructField(n, overrides.get(n, _type_of(n)), True) for n in names])


REQUEST_SCHEMA = _struct(REQUEST_COLS)
SUMMARY_SCHEMA = _struct(SUMMARY_COLS)
RECORD_SCHEMA = _struct(["dpRequestId", *RECORD_FIELDS])
FETCHED_SCHEMA = _struct(["batch_id", "dpRequestId", *RECORD_FIELDS, "local_created_at"])
REPORT_SCHEMA = _struct(REPORT_COLS, {"createdAt": STR, "updated_at": STR})

CALL_SCHEMA = T.StructType(
    [
        T.StructField("call_id", LONG, True),
        T.StructField("dpRequestId", LONG, True),
        T.StructField("attempt", INT, True),
        T.StructField("called_at", TS, True),
        T.StructField("outcome", STR, True),
        T.StructField("payload", STR, True),
        T.StructField("error_text", STR, True),
    ]
)

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("block_number", LONG, True),
        T.StructField("request_count", LONG, True),
        T.StructField("observed_at", TS, True),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", LONG, True),
        T.StructField("started_at", TS, True),
        T.StructField("head_block", LONG, True),
        T.StructField("lookback_hours", INT, True),
        T.StructField("from_zero", T.BooleanType(), True),
    ]
)

# Table name -> declared schema.
TABLES: dict[str, T.StructType] = {
    "dp_requests": REQUEST_SCHEMA,
    "fetched_records": FETCHED_SCHEMA,
    "rpc_calls": CALL_SCHEMA,
    "block_counts": BLOCK_SCHEMA,
    "dp_unique_requests": SUMMARY_SCHEMA,
    "sync_runs": RUN_SCHEMA,
}
