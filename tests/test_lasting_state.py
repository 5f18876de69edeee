"""State that is kept from run to run: metrics, summary changes, daily runs, sketches, bitmaps and streams.

All records are made up for the tests.
"""

import os
import random
from pathlib import Path

from pyspark.sql import functions as F
from offerlog.operators.activity import daily_active_nodes
from offerlog.operators.holes import hole_age_report
from offerlog.operators.sequence import lookup_requests
from offerlog.plans.consecutive import consecutive_daily_runs, summary_changes
from offerlog.plans.daily_metrics import refresh_daily_metrics
from offerlog.sinks.store import RequestStore, SummaryVersions
from tests.test_second_runs import NODE, fetched, requests

DAY = 86400
OTHER = "0x" + "B" * 40


def in_order(rows, folder, parts):
    """Write ``rows`` as files that a stream takes one after another."""
    rows.write.parquet(str(folder)) if parts is None else rows.repartitionByRange(parts, "local_created_at").write.parquet(str(folder))
    for n, file in enumerate(sorted(Path(folder).glob("part-*"))):
        os.utime(file, (1741000000 + n, 1741000000 + n))
    return str(folder)


def written(folder):
    return sorted(str(p.relative_to(folder)) for p in Path(folder).rglob("part-*"))


def test_daily_metrics_follow_late_records(spark, tmp_path):
    requests(spark, [(10, NODE, 5 * DAY + 1), (11, OTHER, 6 * DAY + 1), (12, NODE, 6 * DAY + 2), (13, NODE, 8 * DAY), (14, NODE, 0)]).write.parquet(str(tmp_path / "base"))
    store, metrics = RequestStore(spark, str(tmp_path / "store"), [str(tmp_path / "base")]), str(tmp_path / "metrics")
    run = lambda batch: {r["day"].toordinal() - 719163: tuple(r)[1:] for r in refresh_daily_metrics(store, batch, metrics).collect()}
    assert run(fetched(spark, [10], created=5 * DAY + 1)) == {5: (1, 1, 1, 0), 6: (2, 2, 1, 0), 8: (1, 1, 0, 0)}
    before = written(f"{metrics}/metrics")
    late = fetched(spark, [3], created=4 * DAY).withColumn("dproc", F.lit(OTHER.lower()))  # moves the node's first day from 6 to 4
    assert run(late) == {4: (1, 1, 1, 1), 5: (1, 1, 1, 0), 6: (2, 2, 0, 0), 8: (1, 1, 0, 0)}
    after = written(f"{metrics}/metrics")
    assert {f.split("/")[0] for f in set(before) ^ set(after)} == {"day=1970-01-05", "day=1970-01-07"}
    assert run(late)[4] == (1, 1, 1, 0) and written(f"{metrics}/metrics") == after


def test_summary_changes_lead_to_the_new_version(spark, data_dir, tmp_path):
    root = str(data_dir / "odd")
    store = RequestStore(spark, str(tmp_path / "store"), [f"{root}/dp_requests.parquet"])
    versions = SummaryVersions(spark, str(tmp_path / "summary"))
    batch, old = spark.read.parquet(f"{root}/fetched_records.parquet"), spark.read.parquet(f"{root}/dp_unique_requests.parquet")
    changes = summary_changes(store, batch, versions, old, str(tmp_path / "changes"))
    numbered = [spark.read.parquet(f"{versions.root}/{name}") for _, name in versions._versions()]
    merged = numbered[0].join(changes, "dproc", "left_anti").unionByName(changes.drop("change")).select(numbered[1].columns)
    assert changes.count() > 0 and merged.exceptAll(numbered[1]).count() == 0 and merged.count() == numbered[1].count()
    assert summary_changes(store, batch, versions, old, str(tmp_path / "changes")).count() == 0


def test_repeated_days_add_nothing(spark, tmp_path):
    store, versions = RequestStore(spark, str(tmp_path / "store")), SummaryVersions(spark, str(tmp_path / "summary"))
    batch = fetched(spark, [1, 5], created=7 * DAY + 5, stored=7 * DAY + 9).union(fetched(spark, [3, 5, 6], 1, created=8 * DAY + 5, stored=8 * DAY + 9))
    run = lambda: [tuple(r)[1:] for r in consecutive_daily_runs(store, batch, versions, None, str(tmp_path / "reports")).orderBy("day").collect()]
    assert run() == [(2, 2, 0, 2, 1, 1), (3, 2, 1, 4, 1, 1)]
    assert len(list((tmp_path / "reports").glob("*.csv"))) == 2
    assert [r[1:4] for r in run()] == [(0, 0, 4), (0, 0, 4)]


def test_age_of_holes(spark):
    # Stored by second 10: 5 and 9; by 20: also 2 and 12; by 30: also 7.  Missing: 3, 4, 6, 8, 10 and 11.
    rows = requests(spark, [(i, NODE, s) for i, s in ((5, 5), (9, 9), (2, 15), (12, 19), (7, 25))])
    runs = [(1, 4.0, False), (2, 10.0, False), (3, 20.5, False), (4, 12.0, True), (5, 40.25, False), (6, 99.0, True)]
    runs = spark.createDataFrame(runs, "run_id long, s double, from_zero boolean").withColumn("started_at", F.col("s").cast("timestamp"))
    found = {r["dpRequestId"]: (r["runs_missing"], r["age_seconds"]) for r in hole_age_report(rows, runs, "1970-01-01 00:00:41").collect()}
    assert found == {3: (3, 29), 4: (3, 29), 6: (4, 31), 8: (4, 31), 10: (2, 20), 11: (2, 20)}
    assert hole_age_report(rows.limit(0), runs).count() == 0


def test_lookup_shuffles_bitmaps_only(spark):
    stored = requests(spark, [(i, NODE, 5) for i in (0, 1, 32767, 32768, 32769, 10**12)])
    wanted = spark.createDataFrame([(i,) for i in (0, 1, 2, 32766, 32767, 32768, 32769, 32770, 10**12, 10**12 + 1, 0, None)], "dpRequestId long")
    out = lookup_requests(stored, wanted)
    assert {r["dpRequestId"]: r["found"] for r in out.collect()} == {
        i: i in (0, 1, 32767, 32768, 32769, 10**12) for i in (0, 1, 2, 32766, 32767, 32768, 32769, 32770, 10**12, 10**12 + 1)}
    assert "partial_bitmap_construct_agg" in out._jdf.queryExecution().executedPlan().toString()
