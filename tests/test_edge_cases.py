"""Edge cases: empty stores, offsets, repeats, time formatting, progress."""

import os

import pytest
from pyspark.sql import functions as F

from offerlog.functions import epoch_to_iso
from offerlog.operators import chain, nodes, sequence, shaping
from offerlog.schema import FETCHED_SCHEMA, REQUEST_SCHEMA
from offerlog.sinks import files
from offerlog.sinks.store import RequestStore, append_new_requests, part_range, store_new_requests


def requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def row(i, addr="0x" + "a" * 40, created=1741300000, status=0):
    return (i + 1, i, addr, 1, 1, 10, 1, 60, 0, status, created, created + 10)


def test_offset_store_counts_low_ids_as_missing(spark):
    store = requests(spark, [row(i) for i in range(100, 110)])
    assert sequence.missing_request_count(store).first()["missing_count"] == 100
    assert sequence.missing_request_ids(store).count() == 0


def test_repeated_id_is_stored_once_and_never_replaced(spark, scratch):
    store = RequestStore(spark, scratch)
    first = [(0, 5, "0xAA", 1, 1, 1, 1, 1, 1, 1, 100, 1000), (0, 5, "0xAA", 2, 1, 1, 1, 1, 1, 1, 100, 1000)]
    added = append_new_requests(store, spark.createDataFrame(first, FETCHED_SCHEMA))
    assert [(r["dpRequestId"], r["cpuRequest"], r["dproc"]) for r in added.collect()] == [(5, 1, "0xaa")]
    again = [(1, 5, "0xAA", 9, 9, 9, 9, 9, 9, 9, 100, 2000)]
    assert append_new_requests(store, spark.createDataFrame(again, FETCHED_SCHEMA)).count() == 0
    assert [r["cpuRequest"] for r in store.read().collect()] == [1]


def test_parts_record_their_index_range_and_overlapping_batches_see_them(spark, scratch):
    store = RequestStore(spark, scratch)

    def batch(ids, cpu):
        return spark.createDataFrame([(0, i, "0xAA", cpu, 1, 1, 1, 1, 1, 1, 100, 1000) for i in ids], FETCHED_SCHEMA)

    first = store_new_requests(store, batch([10, 12, 15], 1), "b1")
    assert part_range(first) == (10, 15)
    second = store_new_requests(store, batch([40, 41], 2), "b2")
    assert part_range(second) == (40, 41)
    # 12 and 15 lie inside the first part's range; 20 and 30 fall between the parts.
    store_new_requests(store, batch([12, 15, 20, 30], 3), "b3")
    # Entirely outside every recorded range: nothing earlier is read, all rows are new.
    store_new_requests(store, batch([100, 101], 4), "b4")
    assert store_new_requests(store, batch([200], 5), "b2") is None
    got = sorted((r["dpRequestId"], r["cpuRequest"]) for r in store.read().collect())
    assert got == [(10, 1), (12, 1), (15, 1), (20, 3), (30, 3), (40, 2), (41, 2), (100, 4), (101, 4)]
    empty = store_new_requests(store, spark.createDataFrame([], FETCHED_SCHEMA), "b6")
    assert part_range(empty) is None and store.read().count() == 9


@pytest.mark.parametrize(
    "seconds, tz, text",
    [
        (0, "UTC", "0"),
        (1710037800, "America/New_York", "2024-03-09T21:30:00"),
        (1710054000, "America/New_York", "2024-03-10T03:00:00"),
        (1705363199, "UTC", "2024-01-15T23:59:59"),
        (4294967295, "UTC", "2106-02-07T06:28:15"),
    ],
)
def test_epoch_to_iso(spark, seconds, tz, text):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.range(1).select(epoch_to_iso(F.lit(seconds).cast("bigint"), tz)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == text


def test_large_creation_time_kept_and_clamped(spark):
    batch = spark.createDataFrame([(0, 1, "0xaa", 1, 1, 1, 1, 1, 1, 1, 4294967295, 5)], FETCHED_SCHEMA)
    assert shaping.apply_defaults(batch).first()["createdAt"] == 4294967295
    assert shaping.clamp_to_storage_ranges(batch).first()["createdAt"] == 2147483647


@pytest.mark.parametrize("cur, n, pct", [(7, 100, 7), (1000, 2000, 49), (5, 0, 0), (0, 10, 0), (100, 100, 100)])
def test_progress_rounding(spark, cur, n, pct):
    store = requests(spark, [row(i) for i in range(cur)]) if cur else requests(spark, [])
    runs = spark.createDataFrame([(1, 50, 24, False)], "run_id bigint, head_block bigint, lookback_hours int, from_zero boolean")
    blocks = spark.createDataFrame([(10, n)], "block_number bigint, request_count bigint")
    assert chain.sync_progress(runs, blocks, store).first()["pct"] == pct


def test_address_case_forms_are_one_node(spark):
    store = requests(spark, [row(0, "0xABCDEF" + "0" * 34), row(1, "0xabcdef" + "0" * 34)])
    assert nodes.node_summary(store).count() == 1
    assert nodes.address_case_conflicts(store).first()["spellings"] == 2


def test_committed_folders_under_a_root_with_glob_characters(spark, scratch):
    root = os.path.join(scratch, "run[1]{a,b}*?")
    for name, done in [("p1~x", True), ("p2~y", False), ("p3~z", True)]:
        os.makedirs(os.path.join(root, name))
        if done:
            open(os.path.join(root, name, "_SUCCESS"), "w").close()
    assert files.committed_dirs(spark, root) == ["p1~x", "p3~z"]
    assert files.committed_dirs(spark, os.path.join(scratch, "absent")) == []
