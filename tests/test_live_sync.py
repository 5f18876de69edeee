"""Live sync: forward range, holes, failures left as holes, reruns, cold starts."""

import sys

from pyspark import cloudpickle

from offerlog.plans.live_sync import live_chain_sync, lookback_start
from offerlog.schema import REQUEST_SCHEMA
from offerlog.session import ship_package
from offerlog.sinks.store import RequestStore

# Executors cannot import the test folder; ship the clients with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def made_up_record(i):
    """A made-up record for index ``i``, with an upper-case address."""
    return ("0xAB%038x" % (i % 3), 1, 2, 3, 4, 60, 5, 1, 1741300000 + i)


class Chain:
    """Log length grows by one per 1000 blocks; ``count`` at the head."""

    def __init__(self, head, count):
        self.head, self.count = head, count

    def head_block(self):
        return self.head

    def request_count(self, block):
        return self.count if block is None else block // 1000


class PartlyBroken:
    def fetch(self, i, attempt):
        if i == 8:
            raise ValueError("made up: undecodable record")
        return made_up_record(i)


class Working:
    def fetch(self, i, attempt):
        return made_up_record(i)


def stored_row(i):
    return (i + 1, i, "0xab" + "0" * 38, 1, 1, 1, 1, 1, 1, 0, 1741000000, 1741000100)


def test_lookback_start():
    assert lookback_start(20000, 24, 6.5) == 20000 - 13292
    assert lookback_start(100, 24, 6.5) == 0


def test_live_sync_fills_range_and_holes(spark, scratch):
    ship_package(spark)
    base = f"{scratch}/base"
    spark.createDataFrame([stored_row(i) for i in [0, 1, 2, 5, 6]], REQUEST_SCHEMA).write.parquet(base)
    store = RequestStore(spark, f"{scratch}/store", base=[base])
    first = live_chain_sync(store, Chain(50000, 10), PartlyBroken, ingested_at=1741400000, delay=0.0, partitions=3)
    assert (first.start_id, first.gap_floor, first.source_count) == (6, 0, 10)
    added = {r["dpRequestId"]: r for r in first.added.collect()}
    assert sorted(added) == [3, 4, 7, 9]
    assert added[3]["id"] == 4 and added[3]["dproc"] == "0xab" + "0" * 38
    assert added[9]["createdAt"] == 1741300009 and added[9]["local_created_at"] == 1741400000
    assert [(r["dpRequestId"], r["outcome"]) for r in first.failures.collect()] == [(8, "error")]
    second = live_chain_sync(store, Chain(50000, 10), Working, ingested_at=1741500000, delay=0.0, partitions=3)
    assert [r["dpRequestId"] for r in second.added.collect()] == [8]
    ids = sorted(r["dpRequestId"] for r in store.read().collect())
    assert ids == list(range(10))
    assert live_chain_sync(store, Chain(50000, 10), Working, delay=0.0).added.count() == 0


def test_live_sync_cold_start(spark, scratch):
    ship_package(spark)
    store = RequestStore(spark, f"{scratch}/cold")
    cold = live_chain_sync(store, Chain(20000, 12), Working, ingested_at=1, delay=0.0)
    assert (cold.start_id, cold.gap_floor) == (6, 6)
    assert sorted(r["dpRequestId"] for r in cold.added.collect()) == list(range(6, 12))
    fresh = RequestStore(spark, f"{scratch}/zero")
    full = live_chain_sync(fresh, Chain(20000, 4), Working, from_zero=True, ingested_at=1, delay=0.0)
    assert sorted(r["dpRequestId"] for r in full.added.collect()) == [0, 1, 2, 3]
