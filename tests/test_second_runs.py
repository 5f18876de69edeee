"""Jobs that run again on the same store, folders or stream lose and repeat nothing."""

import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from offerlog import jobs
from offerlog.operators.activity import approx_total_nodes, node_activity_sessions
from offerlog.schema import FETCHED_SCHEMA, REQUEST_SCHEMA
from offerlog.session import ship_package
from offerlog.sinks.store import RequestStore, SummaryVersions, append_new_requests
from offerlog.sources.fetch import FatalClientError, fetch_records, stage
from offerlog.sources.tables import SchemaMismatch, scan_requests
from offerlog.streaming.sync_stream import incremental_sync_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])
NODE = "0x" + "a" * 40


def fetched(spark, ids, batch=0, created=1741300000, stored=1741400000):
    """Made-up fetched records for ``ids``."""
    return spark.createDataFrame([(batch, i, NODE, 1, 1, 1, 1, 60, 0, 0, created, stored) for i in ids], FETCHED_SCHEMA)


def stored_ids(store):
    return sorted(r[0] for r in store.read().select("dpRequestId").collect())


def test_two_streams_share_a_store(spark, tmp_path):
    store = RequestStore(spark, str(tmp_path / "store"))
    for n in (1, 2):
        fetched(spark, [n, n + 10]).write.parquet(str(tmp_path / f"in{n}"))
        for _ in range(2):
            incremental_sync_stream(spark, store, str(tmp_path / f"in{n}"), str(tmp_path / f"checkpoint{n}"))
    assert stored_ids(store) == [1, 2, 11, 12]


def test_daily_run_repeats_without_new_rows(spark, data_dir, tmp_path):
    root, folder = str(data_dir / "sf0.001"), str(tmp_path / "state")
    first = jobs.daily_run(spark, root, folder, jobs.SYNC_AS_OF)
    again = jobs.daily_run(spark, root, folder, jobs.SYNC_AS_OF)
    assert first.added > 0 and again.added == 0
    assert (first.total_nodes, first.active_nodes) == (again.total_nodes, again.active_nodes) and first.active_nodes > 0
    held = spark.read.parquet(f"{folder}/quarantine")
    assert held.count() == held.select("call_id").distinct().count() > 0
    assert SummaryVersions(spark, f"{folder}/summary").latest().count() == first.total_nodes


class Answering:
    def fetch(self, i, attempt):
        if i < 0:
            raise FatalClientError("made up: no such method")
        return (NODE, 1, 1, 1, 1, 60, 0, 0, 1741300000)


def test_fetch_is_spread_and_stops_on_a_fatal_error(spark):
    ship_package(spark)
    got = stage(fetch_records(spark.range(300).withColumnRenamed("id", "dpRequestId").coalesce(1), Answering, partitions=6))
    per_task = got.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) == 6 and got.select("dpRequestId").distinct().count() == got.count() == 300
    with pytest.raises(Exception, match="no such method"):
        fetch_records(spark.range(-1, 1).withColumnRenamed("id", "dpRequestId"), Answering).collect()


def requests(spark, rows):
    return spark.createDataFrame([(i + 1, i, node, 1, 1, 1, 1, 60, 0, 0, created, created) for i, node, created in rows], REQUEST_SCHEMA)


def test_every_file_has_the_declared_types(spark, scratch):
    good = requests(spark, [(1, NODE, 5)])
    good.write.parquet(scratch + "/t")
    assert scan_requests(spark, scratch + "/t").count() == 1
    good.withColumn("createdAt", F.col("createdAt").cast("int")).write.mode("append").parquet(scratch + "/t")
    with pytest.raises(SchemaMismatch):
        scan_requests(spark, scratch + "/t")


def test_empty_address_counts_as_a_node(spark):
    assert round(approx_total_nodes(requests(spark, [(1, "", 5), (2, NODE, 5)])).first()[0]) == 2
