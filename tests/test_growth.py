"""Jobs whose steps, files and rows of state stay few, however much arrives."""

import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from offerlog.plans.corrections import refresh_stored_records
from offerlog.schema import FETCHED_SCHEMA, REQUEST_SCHEMA
from offerlog.session import ship_package
from offerlog.sinks.store import RequestStore, append_new_requests
from offerlog.sources.fetch import fetch_records
from offerlog.streaming.sync_stream import sync_with_restart

cloudpickle.register_pickle_by_value(sys.modules[__name__])
NODE = "0x" + "b" * 40


def fetched(spark, rows):
    """Made-up fetched records from (batch, index, status, delivery time)."""
    return spark.createDataFrame([(b, i, NODE, 1, 1, 1, 1, 60, 0, status, 1741300000, at) for b, i, status, at in rows], FETCHED_SCHEMA)


def stored(spark, rows):
    """Made-up stored requests from (index, status, event time, storing time)."""
    return spark.createDataFrame([(i + 1, i, NODE, 1, 1, 1, 1, 60, 0, status, created, at) for i, status, created, at in rows], REQUEST_SCHEMA)


def ids(df):
    return sorted(r[0] for r in df.select("dpRequestId").collect())


def test_restart_catches_up_in_one_step(spark, tmp_path):
    fetched(spark, [(i, i, 0, 9) for i in range(12)]).repartition(12, "batch_id").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "in"))
    got = sync_with_restart(spark, RequestStore(spark, str(tmp_path / "store")), str(tmp_path / "in"), str(tmp_path / "c"), 2, 1)
    assert ids(got) == list(range(12))
    assert len(list((tmp_path / "c" / "commits").glob("[0-9]*"))) == 3


def test_stop_between_groups_keeps_the_earlier_ones(spark, tmp_path):
    store = RequestStore(spark, str(tmp_path))
    rows = stored(spark, [(i, 0, 5, 9) for i in range(6)]).withColumn("page", F.expr("dpRequestId div 2"))
    part = store.write_groups(rows, "page", "pages")
    assert ids(store.read()) == []
    (tmp_path / "parts" / part.rsplit("/", 1)[-1] / "_upto-1").mkdir()  # as a stop after the second group leaves it
    assert ids(store.read()) == [0, 1, 2, 3]


class Watched(RequestStore):
    def write_groups(self, rows, key, name):
        self.plan = rows._jdf.queryExecution().executedPlan().toString()
        return super().write_groups(rows, key, name)


class Echo:
    def fetch(self, i, attempt):
        return (NODE, 1, 1, 1, 1, 60, 0, 0, 1741300000)


def test_dealt_indexes_stay_together(spark):
    ship_package(spark)
    wanted = spark.range(0, 80, numPartitions=4).withColumnRenamed("id", "dpRequestId")
    got = fetch_records(wanted, Echo, dealt=True).groupBy(F.spark_partition_id()).agg(F.min("dpRequestId"), F.max("dpRequestId"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [(0, 19), (20, 39), (40, 59), (60, 79)]


def test_correction_loses_no_record_beside_a_changed_one(spark, tmp_path):
    stored(spark, [(1, 0, 5, 10), (1, 1, 5, 90), (2, 0, 5, 10)]).write.parquet(str(tmp_path / "base"))
    old, new = RequestStore(spark, str(tmp_path / "old"), base=[str(tmp_path / "base")]), RequestStore(spark, str(tmp_path / "new"))
    changes = refresh_stored_records(old, fetched(spark, [(0, 1, 1, 50)]), new)
    assert [(r["dpRequestId"], r["status"], r["local_created_at"]) for r in changes.collect()] == [(1, 1, 10)]
    assert ids(new.read()) == [1, 1, 2]
