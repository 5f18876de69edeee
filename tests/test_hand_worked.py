"""Hand-worked cases on a seven-row log whose answers are known by reading.

The log holds ids 0 to 11, of which seven are stored; A to D are four node
addresses.  The clock is 2024-01-16 12:00 UTC, so the reported day is
2024-01-15 (1705276800 < createdAt < 1705363200).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlog.operators import chain, nodes, quality, sequence, shaping
from offerlog.schema import REQUEST_SCHEMA

AS_OF = 1705406400
ADDR = {k: "0x" + (c * 40) for k, c in zip("ABCD", "abcd")}

# dpRequestId, node, cpu, mem, storage, bandwidth, duration, price, status, createdAt
LOG = [
    (0, "A", 2, 4, 40, 1, 60, 1, 2, 1705190400),
    (1, "B", 1, 1, 10, 1, 60, 0, 0, 1705276800),
    (2, "A", 4, 8, 80, 1, 300, 2, 0, 1705276801),
    (5, "C", 8, 200, 255, 2, 120, 3, 1, 1705363199),
    (6, "C", 16, 64, 100, 2, 120, 3, 0, 1705363199),
    (8, "D", 1, 2, 20, 1, 60, 0, 0, 1705363200),
    (9, "A", 6, 16, 90, 1, 60, 1, 1, 1705400000),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(i + 1, i, ADDR[n], *rest, AS_OF) for i, n, *rest in LOG]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def by_node(df, *cols):
    return {r["dproc"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_summary_latest_and_earliest(log):
    latest = by_node(nodes.node_summary(log), "id", "dpRequestId", "status", "updated_at", "nodes_count", "cpuRequest")
    assert latest == {
        ADDR["A"]: (10, 9, 2, 1705400000, 3, 6),
        ADDR["B"]: (2, 1, 0, 1705276800, 1, 1),
        ADDR["C"]: (7, 6, 1, 1705363199, 2, 16),
        ADDR["D"]: (9, 8, 0, 1705363200, 1, 1),
    }
    earliest = by_node(nodes.node_summary(log, "earliest"), "cpuRequest", "status")
    assert earliest == {ADDR["A"]: (2, 2), ADDR["B"]: (1, 0), ADDR["C"]: (8, 1), ADDR["D"]: (1, 0)}


def test_active_nodes_open_and_left_closed(log):
    assert set(by_node(nodes.active_nodes(log, AS_OF))) == {ADDR["A"], ADDR["C"]}
    assert set(by_node(nodes.active_addresses(log, AS_OF, "left"))) == {ADDR["A"], ADDR["B"], ADDR["C"]}
    counts = nodes.active_node_count(log, None, AS_OF).first()
    assert (counts["total_nodes"], counts["active_nodes"]) == (4, 2)


def test_watermarks_count_and_gaps(log):
    assert sequence.high_watermark(log).first()["max_dpRequestId"] == 9
    assert sequence.low_watermark(log).first()["min_dpRequestId"] == 0
    assert sequence.request_count(log).first()["request_count"] == 7
    ids = sorted(r[0] for r in sequence.missing_request_ids(log).collect())
    assert ids == [3, 4, 7]
    tail = sorted(r[0] for r in sequence.missing_request_ids(log, source_count=12).collect())
    assert tail == [3, 4, 7, 10, 11]
    runs = sorted(tuple(r) for r in sequence.missing_id_runs(log).collect())
    assert runs == [(3, 4, 2), (7, 7, 1)]


def test_pages_of_two(log):
    first = sorted(tuple(r) for r in sequence.missing_ids_page(log, per_page=2).collect())
    assert first == [(3, 5), (4, 5)]
    second = sorted(tuple(r) for r in sequence.missing_ids_page(log, cursor=5, per_page=2).collect())
    assert second == [(7, 8)]
    assert sequence.missing_ids_page(log, cursor=8, per_page=2).count() == 0


def test_resume_and_progress(spark, log):
    runs = spark.createDataFrame([(1, None, 24, False)], "run_id bigint, head_block bigint, lookback_hours int, from_zero boolean")
    runs = runs.withColumn("started_at", F.lit(None).cast("timestamp"))
    blocks = spark.createDataFrame([(100, 12)], "block_number bigint, request_count bigint")
    progress = chain.sync_progress(runs, blocks, log).first()
    assert (progress["source_count"], progress["cur"], progress["pct"]) == (12, 9, 75)
    resume = chain.resume_point(runs, blocks, log).first()
    assert (resume["start_id"], resume["gap_floor"]) == (9, 0)


def test_clamping_changes_only_the_long_duration(spark, log):
    batch = log.drop("id").withColumn("batch_id", F.lit(0).cast("bigint"))
    clamped = shaping.clamp_to_storage_ranges(batch).filter("was_clamped").collect()
    assert [(r["dpRequestId"], r["duration"]) for r in clamped] == [(2, 255)]


def test_report_times(log):
    report = {r["dproc"]: r for r in nodes.daily_report(log, AS_OF).collect()}
    assert report[ADDR["C"]]["updated_at"] == "2024-01-15T23:59:59"
    assert report[ADDR["A"]]["createdAt"] == "2024-01-16T10:13:20"


@pytest.mark.parametrize("buckets", [1 << 16, 4, 1])
def test_running_totals_match_a_plain_loop(spark, monkeypatch, buckets):
    monkeypatch.setattr(sequence, "MAX_PREFIX_BUCKETS", buckets)
    rows = [(-7, 3, 10), (-2, None, None), (0, 5, 4), (3, 0, 2), (4, 2, None), (40, 1, 50), (41, 7, 1), (1000, 0, 3)]
    df = spark.createDataFrame(rows, "k bigint, n bigint, m bigint")
    got = {r["k"]: (r["running_sum"], r["running_max"]) for r in sequence.running_totals(df, "k", "n", "m").collect()}
    expected, total, top = {}, 0, None
    for k, n, m in sorted(rows):
        total += n or 0
        if m is not None:
            top = m if top is None else max(top, m)
        expected[k] = (total, top)
    assert got == expected


def test_running_totals_of_nothing(spark):
    df = spark.createDataFrame([], "k bigint, n bigint, m bigint")
    assert sequence.running_totals(df, "k", "n", "m").count() == 0


def test_fetch_failure_report(spark):
    good = "0x" + "".join(format(v, "064x") for v in [0xAB, 1, 1, 1, 1, 1, 1, 1, 1700000000])
    t = dt.datetime(2025, 3, 14, 2, 0, 0)
    s = dt.timedelta(seconds=1)
    # made up: a small call log with retries, an exact repeat and a malformed payload
    rows = [
        (1, 100, 1, t, "aborted", None, "connection aborted"),
        (2, 100, 2, t + s, "ok", good, None),
        (3, 200, 1, t, "aborted", None, "connection aborted"),
        (3, 200, 1, t, "aborted", None, "connection aborted"),
        (4, 200, 2, t + 2 * s, "error", None, "execution reverted"),
        (5, 300, 1, t + 3 * s, "ok", good[:-4], None),
    ]
    calls = spark.createDataFrame(
        rows, "call_id bigint, dpRequestId bigint, attempt int, called_at timestamp, outcome string, "
        "payload string, error_text string"
    )
    got = {r["dpRequestId"]: r for r in quality.fetch_failure_report(calls).collect()}
    assert sorted(got) == [200, 300]
    assert (got[200]["attempts"], got[200]["last_outcome"], got[200]["last_error"]) == (2, "error", "execution reverted")
    assert got[200]["first_call"] == t and got[200]["last_call"] == t + 2 * s
    assert (got[300]["attempts"], got[300]["last_outcome"], got[300]["last_error"]) == (1, "ok", "malformed payload")
