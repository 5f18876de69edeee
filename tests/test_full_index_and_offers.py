"""A first full index that is stopped midway, corrections of stored records, and offers worth comparing."""

import itertools
import random
import sys

import pytest
from pyspark import cloudpickle

from offerlog.operators.offers import unbeaten_offers
from offerlog.plans.corrections import refresh_stored_records
from offerlog.plans.first_index import first_full_index
from offerlog.schema import FETCHED_SCHEMA, OFFER_COLS, REQUEST_SCHEMA
from offerlog.session import ship_package
from offerlog.sinks.store import RequestStore, SummaryVersions
from offerlog.sources.fetch import FatalClientError

# Executors cannot import the test folder; ship the clients with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Chain:
    def __init__(self, count):
        self.count = count

    def head_block(self):
        return 1

    def request_count(self, block):
        return self.count


class Client:
    """Made-up records; index 4 can't be read, and indexes outside ``lo`` to ``hi`` stop the run."""

    lo, hi = 0, 10

    def fetch(self, i, attempt):
        if not self.lo <= i < self.hi:
            raise FatalClientError(f"made up: asked for {i}")
        if i == 4:
            raise ValueError("made up: undecodable record")
        return ("0xAB%d" % (i % 6), 1, 2, 3, 4, 60, 5, 1, 1741300000 + i)


class StopsEarly(Client):
    hi = 6


class Rest(Client):
    lo = 6


def test_full_index_goes_on_after_a_stop(spark, scratch):
    ship_package(spark)
    store, versions = RequestStore(spark, f"{scratch}/store"), SummaryVersions(spark, f"{scratch}/summary")

    def run(chain, client):
        return first_full_index(store, chain, client, f"{scratch}/progress", versions, f"{scratch}/report", 1741400000, ranges=4, ingested_at=7, delay=0.0)

    with pytest.raises(Exception, match="asked for"):
        run(Chain(10), StopsEarly)
    assert sorted(r.dpRequestId for r in store.read().collect()) == [0, 1, 2, 3, 5]
    ranges, report = run(Chain(12), Rest)  # the log has grown; a later sync fetches that
    expected = [(1, 0, 2, 3, 0, 3), (2, 3, 5, 2, 1, 5), (3, 6, 8, 3, 0, 5), (4, 9, 9, 1, 0, 5)]
    assert [tuple(r) for r in ranges.orderBy("range_no").collect()] == expected
    assert report.total_nodes == 5


def test_corrections(spark, scratch):
    row = lambda i, dproc, status, created: (i + 1, i, dproc, 1, 1, 1, 1, 1, 1, status, created, 100)
    delivery = lambda i, at, batch, dproc, status, created: (batch, i, dproc, 9, 9, 9, 9, 9, 9, status, created, at)
    spark.createDataFrame([row(0, "0xA", 1, 5), row(1, " ", 0, 0), row(2, "0xC", 2, 8), row(3, "", 3, 0)], REQUEST_SCHEMA).write.parquet(f"{scratch}/base")
    deliveries = spark.createDataFrame([
        delivery(0, 101, 1, "0xB", 2, 6), delivery(0, 102, 2, None, None, None), delivery(1, 101, 1, " 0xD ", 0, 7), delivery(1, 101, 2, " ", None, 0),
        delivery(2, 100, 1, "0xC", 5, 9), delivery(9, 200, 1, "0xE", 1, 1)], FETCHED_SCHEMA)
    first = RequestStore(spark, f"{scratch}/first")
    changes = refresh_stored_records(RequestStore(spark, f"{scratch}/old", base=[f"{scratch}/base"]), deliveries, first)
    assert sorted(map(tuple, changes.collect())) == [row(0, "0xA", 2, 5), row(1, "0xd", 0, 7)]
    assert sorted(map(tuple, first.read().collect())) == [row(0, "0xA", 2, 5), row(1, "0xd", 0, 7), row(2, "0xC", 2, 8), row(3, "", 3, 0)]
    assert refresh_stored_records(first, deliveries, RequestStore(spark, f"{scratch}/second")).isEmpty()


@pytest.mark.parametrize("block", [3, 4096])
def test_unbeaten_offers_equal_a_plain_search(spark, block):
    chance = random.Random(5)
    made = {f"0x{i}": tuple(chance.randrange(4) for _ in OFFER_COLS) for i in range(120)} | {"0xcopy": (3, 3, 3, 3, 0, 3), "0xtwin": (3, 3, 3, 3, 0, 3)}
    rows = [(i, i, node, *offer, 0, 1741305601, 0) for i, (node, offer) in enumerate(made.items())] + [(999, 999, " ", 9, 9, 9, 9, 9, 0, 0, 1741305601, 0)]
    beaten = {b for (a, x), (b, y) in itertools.permutations(made.items(), 2) if x != y and all(p >= q for p, q in zip(x[:5], y)) and x[5] <= y[5]}
    found = unbeaten_offers(spark.createDataFrame(rows, REQUEST_SCHEMA), 1741435200, block)
    assert sorted(r.dproc for r in found.collect()) == sorted(set(made) - beaten)
